WITH RECURSIVE queue AS MATERIALIZED (
    SELECT * FROM ({{score_to_gold}})
    QUALIFY row_number() OVER (ORDER BY score DESC, txn_id) <= ceil(0.005 * count(*) OVER ())
),
features AS (SELECT * EXCLUDE (score) FROM queue),
trees AS (SELECT * FROM model_trees WHERE model_name = 'current'),
splits AS ({{tree_nodes}}),
links AS (SELECT tree_id, node AS parent, unnest([left_child, right_child]) AS node FROM splits),
-- Each leaf gives half of its value to its parent, a quarter to its grandparent, and so on.
parts AS (
    SELECT tree_id, -1 - unnest(range(len(leaf_value))) AS node, unnest(leaf_value) AS part FROM trees
    UNION ALL
    SELECT tree_id, parent, part / 2 FROM parts JOIN links USING (tree_id, node)
),
worth AS (SELECT tree_id, node, sum(part) AS value FROM parts GROUP BY ALL),
credits AS (
    SELECT txn_id, splits.feature, reached.value - origin.value AS credit
    FROM ({{tree_paths}}) paths
    JOIN worth reached ON reached.tree_id = paths.tree_id AND reached.node = paths.node
    JOIN worth origin ON origin.tree_id = paths.tree_id AND origin.node = paths.parent
    JOIN splits ON splits.tree_id = paths.tree_id AND splits.node = paths.parent
    UNION ALL
    SELECT txn_id, feature, 0 FROM ({{feature_values}})
),
totals AS (SELECT txn_id, feature, sum(credit) AS contribution FROM credits GROUP BY ALL)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, feature)::INT AS position,
    feature, contribution, score
FROM totals JOIN queue USING (txn_id)
QUALIFY position <= 3
