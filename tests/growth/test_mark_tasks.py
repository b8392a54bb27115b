from pyspark.sql.functions import spark_partition_id

from gradeloom.operators.uploads import mark_history


def test_partition_size_stays_bounded_as_marks_grow(spark, few_rows_per_task):
    uploads = spark.range(2).selectExpr(
        "1L AS exam_id", "id AS upload_id", "timestamp_seconds(id) AS uploaded_at"
    )
    marks = spark.range(600).selectExpr(
        "id % 2 AS upload_id",
        "string(id div 2) AS candidate_id",
        "'i' AS item_id",
        "id AS points",
    )
    result = (
        mark_history(uploads, marks, 600)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(zip(result.points, result.version)) == [
        (n, 1 + n % 2) for n in range(600)
    ]
    assert result.task.value_counts().max() <= 60
