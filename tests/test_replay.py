import os
from valora.sources import commits


def test_two_jobs_cannot_commit_the_same_day(spark, tmp_path):
    commits.commit(spark, str(tmp_path), "2024-01-01", {"a": 1})
    try:
        commits.commit(spark, str(tmp_path), "2024-01-01", {"a": 2})
        raise AssertionError("committed twice")
    except RuntimeError:
        assert commits.committed(spark, str(tmp_path)) == {"2024-01-01": {"a": 1}}
