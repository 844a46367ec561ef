"""DuckDB reference queries for ``plans.balancing``."""

from gripelens.plans.features_sql import WITH_FEATURES

BALANCE_PLAN = f"""{WITH_FEATURES}
SELECT label, count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    IF(n_train = 0, 0, max(n_train) OVER () - n_train) AS n_synthetic,
    greatest(least(5, n_train - 1), 0)::INTEGER AS n_neighbours
FROM examples GROUP BY label"""

# Brute-force search over all pairs of examples with the same label.
NEAREST_NEIGHBOURS = f"""{WITH_FEATURES}, lengths AS (
    SELECT example_id, e.label, coalesce(sum(value * value), 0) AS square
    FROM examples AS e LEFT JOIN entries USING (example_id)
    WHERE e.split = 'train' GROUP BY ALL
), products AS (
    SELECT a.example_id, b.example_id AS neighbour_id, sum(a.value * b.value) AS product
    FROM entries AS a JOIN entries AS b USING (label, term, split)
    WHERE split = 'train' GROUP BY ALL
), pairs AS (
    SELECT a.example_id, label, b.example_id AS neighbour_id, a.square + b.square AS squares
    FROM lengths AS a JOIN lengths AS b USING (label) WHERE a.example_id != b.example_id
), distances AS (
    SELECT *, abs(round(squares - 2 * coalesce(product, 0), 9)) AS sq_distance
    FROM pairs LEFT JOIN products USING (example_id, neighbour_id)
)
SELECT example_id,
    (row_number() OVER (
        PARTITION BY example_id ORDER BY sq_distance, neighbour_id))::INTEGER AS position,
    label, neighbour_id, sq_distance
FROM distances QUALIFY position <= 5"""
