import pytest
from millrace.plans.runs import curves, sql
from tests.awkward import START_TIME, write_tables
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    curves.learning_curves: sql.LEARNING_CURVES,
    curves.best_epoch_per_run: sql.BEST_EPOCH_PER_RUN,
    curves.early_stop_epochs: sql.EARLY_STOP_EPOCHS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))
