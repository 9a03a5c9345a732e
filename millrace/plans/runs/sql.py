"""Independent DuckDB SQL reference queries for the training log jobs, run on the input tables."""

_LATEST_METRICS = """
SELECT run_id, metric, split, epoch, if(isfinite(metric_value), metric_value, NULL) AS v
FROM training_history WHERE split IN ('train', 'valid')
QUALIFY row_number() OVER (PARTITION BY run_id, metric, split, epoch ORDER BY logged_at DESC) = 1"""

LEARNING_CURVES = f"""
SELECT *, if(metric = 'acc', max(valid_value) OVER so_far, min(valid_value) OVER so_far)
          AS best_valid_so_far
FROM (SELECT run_id, metric, epoch, max(v) FILTER (split = 'train') AS train_value,
             max(v) FILTER (split = 'valid') AS valid_value
      FROM ({_LATEST_METRICS}) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY run_id, metric ORDER BY epoch)"""

BEST_EPOCH_PER_RUN = f"""
SELECT run_id, metric, epoch AS best_epoch, valid_value, train_value,
       count(*) OVER (PARTITION BY run_id, metric) AS n_epochs
FROM ({LEARNING_CURVES}) WHERE metric IN ('loss', 'rmse') AND valid_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY valid_value, epoch) = 1"""

EARLY_STOP_EPOCHS = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT run_id, metric, epoch, valid_value AS v, if(metric = 'loss', 1e-3, 0) AS margin,
           row_number() OVER (curve ORDER BY epoch) AS place, count(*) OVER curve AS n
    FROM ({LEARNING_CURVES}) WHERE metric IN ('loss', 'rmse')
    WINDOW curve AS (PARTITION BY run_id, metric)
    QUALIFY count(valid_value) OVER curve > 0
), walk AS (
    SELECT run_id, metric, n, 0::BIGINT AS place, NULL::INT AS epoch,
           NULL::INT AS kept_epoch, NULL::DOUBLE AS kept_value, 0 AS waited
    FROM points WHERE points.place = 1
    UNION ALL
    SELECT run_id, metric, n, place, epoch, if(better, epoch, kept_epoch),
           if(better, v, kept_value), if(better, 0, waited + 1)
    FROM (SELECT p.*, kept_epoch, kept_value, waited,
                 v IS NOT NULL AND (kept_value IS NULL OR v + margin < kept_value) AS better
          FROM walk AS w JOIN points AS p
            ON p.run_id = w.run_id AND p.metric = w.metric AND p.place = w.place + 1
          WHERE waited < 10)
)
SELECT run_id, metric, if(waited = 10, epoch, NULL) AS stop_epoch, kept_epoch, kept_value,
       n - place AS epochs_saved
FROM walk WHERE waited = 10 OR place = n"""

RUN_STATE = f"""
SELECT run_id, metric, max(epoch) AS last_epoch,
       first(epoch ORDER BY v, epoch) FILTER (v IS NOT NULL) AS best_epoch, min(v) AS best_value,
       coalesce(last_epoch::BIGINT - best_epoch >= 10, true) AS stalled
FROM ({_LATEST_METRICS}) WHERE split = 'valid' AND metric IN ('loss', 'rmse') GROUP BY run_id, metric"""
