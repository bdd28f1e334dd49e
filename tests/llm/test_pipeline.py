"""Test resuming the pipeline after a failure, using lightweight stub stages."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from corpus_pipeline import resume
from tests.support import read_rows, to_sorted_tuples


def test_resume_reruns_only_incomplete_stages(spark, sample_folder, tmp_path):
    stage_calls = []

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            stage_calls.append(divisor)
            return docs.filter(col("doc_id") % divisor != 0)

        return f"without_{divisor}", stage

    def failing_stage(spark, docs, sf_dir):
        return docs.filter(assert_true(col("doc_id") < 0, "out of order").isNull())

    stages = [make_filter_stage(divisor) for divisor in (2, 3, 5, 7)]
    with pytest.raises(PySparkException, match="out of order"):
        resume(
            spark,
            sample_folder,
            str(tmp_path),
            [*stages[:2], ("without_5", failing_stage)],
        )
    results = [resume(spark, sample_folder, str(tmp_path), stages) for _ in range(2)]

    assert stage_calls == [2, 3, 5, 7]
    ids = sorted(row["doc_id"] for row in read_rows(sample_folder, "documents"))
    for result in results:
        assert to_sorted_tuples(result, "doc_id") == [
            (n,) for n in ids if all(n % p for p in stage_calls)
        ]
    # The resumed run must not delete output written by the first attempt.
    completed_stages = {
        marker.parent.name.split("-")[0] for marker in tmp_path.glob("*/_SUCCESS")
    }
    assert completed_stages == {"without_3", "without_7"}
