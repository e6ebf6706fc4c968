import pytest
from pyspark.errors import PySparkException

from pressvault.llm.resumable import run_steps
from tests.support import collect_sorted_tuples


def evens(rows, keep):
    return keep(rows.where("id % 2 = 0"))


def squares(rows, keep):
    return rows.selectExpr("id * id AS id")


def dies_while_writing(rows, keep):
    return rows.selectExpr("if(id < 4, id, raise_error('made-up failure')) AS id")


def test_rerun_resumes_after_last_completed_step(spark, tmp_path):
    with pytest.raises(PySparkException, match="made-up failure"):
        run_steps(
            spark.range(6),
            [("evens", evens), ("squares", dies_while_writing)],
            str(tmp_path),
        )
    results = run_steps(
        spark.range(6),
        [("evens", dies_while_writing), ("squares", squares)],
        str(tmp_path),
    )
    assert [(result.step, result.rows, result.resumed) for result in results] == [
        ("evens", 3, True),
        ("squares", 3, False),
    ]
    assert collect_sorted_tuples(spark.read.parquet(results[-1].location), "id") == [
        (0,),
        (4,),
        (16,),
    ]


def test_rejects_existing_output_from_different_upstream_steps(spark, tmp_path):
    results = run_steps(
        spark.range(0), [("evens", evens), ("squares", squares)], str(tmp_path)
    )
    assert [result.rows for result in results] == [0, 0]
    with pytest.raises(ValueError, match="new folder"):
        run_steps(
            spark.range(0), [("other", squares), ("squares", squares)], str(tmp_path)
        )
