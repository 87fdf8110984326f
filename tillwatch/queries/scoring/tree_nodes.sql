-- One row per inner node of the saved trees.
SELECT tree_id, unnest(range(len(threshold))) AS node, unnest(split_feature) AS feature, unnest(threshold) AS threshold,
    unnest(default_left) AS default_left, unnest(left_child) AS left_child, unnest(right_child) AS right_child
FROM model_trees
