-- Every move of every row of `features` through each tree of `trees`. A negative `node` is a leaf.
WITH RECURSIVE inputs AS MATERIALIZED ({{feature_values}}),
nodes AS MATERIALIZED ({{tree_nodes}}),
moves AS (
    SELECT txn_id, unnest((SELECT list(tree_id) FROM trees)) AS tree_id, NULL::INT AS parent, 0 AS node FROM features
    UNION ALL
    SELECT txn_id, tree_id, moves.node, if(coalesce(value <= threshold, default_left), left_child, right_child)
    FROM moves JOIN nodes USING (tree_id, node) JOIN inputs USING (txn_id, feature)
)
SELECT * FROM moves
