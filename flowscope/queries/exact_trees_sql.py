"""DuckDB reference SQL for ``flowscope.queries.exact_trees``."""

from flowscope.queries.shared_sql import (
    FEATURE_NAMES,
    FEATURE_VALUES,
    FLOW_HASH,
    TRAINABLE_FLOWS,
)

_SPLIT_COST = """
    a_left * (n_left - a_left) / n_left
    + (a - a_left) * (n - n_left - a + a_left) / (n - n_left)
"""

BEST_SPLITS = f"""
WITH examples AS (SELECT label, {FEATURE_VALUES} AS x FROM {TRAINABLE_FLOWS}),
cuts AS (
    SELECT feature_no, cut, sum(count(*)) OVER upto AS n_left, sum(sum(label)) OVER upto AS a_left,
           sum(count(*)) OVER whole AS n, sum(sum(label)) OVER whole AS a
    FROM (SELECT label, unnest(x) AS cut, generate_subscripts(x, 1) AS feature_no FROM examples)
    GROUP BY feature_no, cut
    WINDOW whole AS (PARTITION BY feature_no), upto AS (PARTITION BY feature_no ORDER BY cut)
),
cheapest AS (
    SELECT *, {_SPLIT_COST} AS split_cost FROM cuts WHERE n_left < n
    QUALIFY split_cost <= min(split_cost) OVER (PARTITION BY feature_no) * (1 + 1e-12)
),
best AS (
    SELECT *, split_cost <= min(split_cost) OVER () * (1 + 1e-12) AS is_lowest FROM cheapest
    QUALIFY cut = min(cut) OVER (PARTITION BY feature_no)
)
SELECT {FEATURE_NAMES}[feature_no] AS feature, cut, split_cost, n_left::BIGINT AS n_left,
       (n - n_left)::BIGINT AS n_right, a_left / n_left AS p_left,
       (a - a_left) / (n - n_left) AS p_right,
       feature_no = min(feature_no) FILTER (is_lowest) OVER () AS is_best
FROM best
"""


def _build_level_sql(depth: int) -> str:
    """Build CTEs that fit one level's splits on training rows and route all rows through them."""
    return f"""
    sides_{depth} AS (
        SELECT tree, node_no, feature_no, cut, count(*) AS n, sum(label) AS a,
               count(*) FILTER (v < cut) AS n_left, sum(label) FILTER (v < cut) AS a_left
        FROM (
            SELECT *, 1::BIGINT << unnest(range(41)) AS cut
            FROM (SELECT * EXCLUDE (x), unnest(x) AS v, generate_subscripts(x, 1) AS feature_no
                  FROM rows_{depth} WHERE trains)
        )
        GROUP BY ALL
    ),
    splits_{depth} AS MATERIALIZED (
        SELECT DISTINCT ON (tree, node_no) tree, node_no, feature_no, cut, {_SPLIT_COST} AS cost
        FROM sides_{depth} WHERE n_left > 0 AND n_left < n
        QUALIFY cost <= min(cost) OVER (PARTITION BY tree, node_no) * (1 + 1e-12)
            AND cost * (1 + 1e-12) < a * (n - a) / n
        ORDER BY feature_no, cut
    ),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT tree, trains, label, x,
               coalesce(2 * node_no + (x[feature_no] >= cut)::INT, node_no) AS node_no
        FROM rows_{depth} LEFT JOIN splits_{depth} USING (tree, node_no)
    )"""


def _union_levels(cte_prefix: str, n_levels: int) -> str:
    levels = (
        f"SELECT {depth} AS depth, * FROM {cte_prefix}_{depth}"
        for depth in range(n_levels)
    )
    return " UNION ALL ".join(levels)


EXACT_TREE_NODES = f"""
WITH rows_0 AS MATERIALIZED (
    SELECT 0 AS tree, true AS trains, label, {FEATURE_VALUES} AS x, 1 AS node_no
    FROM {TRAINABLE_FLOWS}
),
{", ".join(map(_build_level_sql, range(4)))},
nodes AS (
    SELECT DISTINCT node_no, count(*) AS n_rows, sum(label)::BIGINT AS n_attacks
    FROM ({_union_levels("rows", 5)}) GROUP BY depth, node_no
)
SELECT node_no, {FEATURE_NAMES}[feature_no] AS feature, cut, n_rows, n_attacks,
       (2 * n_attacks > n_rows)::INT AS prediction
FROM nodes LEFT JOIN ({_union_levels("splits", 4)}) USING (node_no)
"""

ACCURACY_BY_DEPTH = f"""
WITH folds AS (
    SELECT ('0x' || {FLOW_HASH}[8])::INT % 2 AS fold, label, {FEATURE_VALUES} AS x,
           unnest([0, 1]) AS tree
    FROM {TRAINABLE_FLOWS}
),
rows_0 AS MATERIALIZED (
    SELECT tree, tree = fold AS trains, label, x, 1 AS node_no FROM folds
    WHERE (SELECT count(DISTINCT fold) FROM folds) = 2
),
{", ".join(map(_build_level_sql, range(3)))},
verdicts AS (
    SELECT *, avg(label) FILTER (trains) OVER (PARTITION BY depth, tree, node_no) > 0.5 AS flagged
    FROM ({_union_levels("rows", 4)})
),
accuracies AS (
    SELECT depth, tree, avg((flagged::INT = label)::INT) AS accuracy
    FROM verdicts WHERE NOT trains GROUP BY ALL
)
SELECT depth AS max_depth, avg(accuracy) AS mean_accuracy,
       row_number() OVER (ORDER BY mean_accuracy DESC, depth) = 1 AS is_best
FROM accuracies GROUP BY depth
"""
