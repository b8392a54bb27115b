"""Detect duplicate uploads, select the latest ones and track changes between revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    max_by,
    md5,
    min_by,
    octet_length,
    struct,
    when,
)

from gradeloom.model import CANDIDATE_KEY, EXAM_KEY
from gradeloom.operators.ranking import with_position
from gradeloom.operators.skew import (
    repartition_by_size,
    get_latest_records,
    lookup_join,
)

UPLOAD_ORDER = ["uploaded_at", "upload_id"]


def with_digest(uploads: DataFrame) -> DataFrame:
    """Add ``digest``, the hexadecimal MD5 of the file's bytes."""
    return uploads.withColumn("digest", md5("csv_bytes"))


def compute_fingerprints(uploads: DataFrame) -> DataFrame:
    """Return one row per distinct file, with its upload count and distinct exam count."""
    return (
        with_digest(uploads.filter(col("csv_bytes").isNotNull()))
        .groupBy("digest", octet_length("csv_bytes").cast("long").alias("n_bytes"))
        .agg(
            count("*").alias("n_uploads"),
            count_distinct("exam_id").alias("n_exams"),
            F.min("upload_id").alias("first_upload_id"),
        )
    )


def get_latest_uploads(uploads: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest upload per ``key``. Drop ``csv_bytes`` first to avoid shuffling it."""
    return get_latest_records(uploads, key, struct(*UPLOAD_ORDER))


def filter_revised_exam_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads of exams that have more than one upload."""
    revised_exams = uploads.groupBy(*EXAM_KEY).count().filter(col("count") > 1)
    return lookup_join(uploads, revised_exams, EXAM_KEY, "left_semi")


def export_changes(uploads: DataFrame, candidates: DataFrame) -> DataFrame:
    """Diff each upload against the exam's previous one for added, removed and changed candidates.

    Args:
        uploads: ``upload_id``, ``exam_id`` and ``uploaded_at`` of the files to compare.
        candidates: ``candidate_id``, ``points`` and ``outcome`` per ``upload_id``.
    """
    history = with_position(
        uploads.select(*EXAM_KEY, *UPLOAD_ORDER), EXAM_KEY, UPLOAD_ORDER
    )
    previous_uploads = history.select(
        *EXAM_KEY,
        (col("position") + 1).alias("position"),
        col("upload_id").alias("previous_upload_id"),
    )
    revision_key = ["upload_id", "exam_id", "previous_upload_id"]
    diff_sides = history.join(previous_uploads, [*EXAM_KEY, "position"]).select(
        *revision_key, explode(array("previous_upload_id", "upload_id")).alias("side")
    )
    result = struct("points", "outcome").alias("result")
    results = candidates.select(col("upload_id").alias("side"), "candidate_id", result)
    is_new = col("side") == col("upload_id")
    compared = (
        lookup_join(results, diff_sides, ["side"])
        .groupBy(*revision_key, "candidate_id")
        .agg(
            F.max(when(~is_new, col("result"))).alias("old"),
            F.max(when(is_new, col("result"))).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        *revision_key,
        "candidate_id",
        change_type.alias("change"),
        old["points"].alias("old_points"),
        new["points"].alias("new_points"),
        old["outcome"].alias("old_outcome"),
        new["outcome"].alias("new_outcome"),
    )


def mark_history(
    uploads: DataFrame, marks: DataFrame, n_marks: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of marks, collapsing consecutive uploads with the same points.

    Each row is one ``version`` of a mark, valid from ``from_upload_id`` at ``marked_at``.
    ``until_upload_id`` is the upload that changed or removed it, if any.

    Args:
        uploads: ``upload_id``, ``exam_id`` and ``uploaded_at`` of every upload of the target exams.
        marks: ``candidate_id``, ``item_id`` and ``points`` per ``upload_id``.
        n_marks: the estimated number of marks. Only affects partitioning.
    """
    history = with_position(
        uploads.select(*EXAM_KEY, *UPLOAD_ORDER), EXAM_KEY, UPLOAD_ORDER
    )
    position = col("position")
    points = col("points")
    next_uploads = history.select(*EXAM_KEY, position - 1, "upload_id").toDF(
        *EXAM_KEY, "position", "next_id"
    )
    mark_key = [*CANDIDATE_KEY, "item_id"]
    mark_window = Window.partitionBy(*mark_key).orderBy(position)
    is_unchanged = (
        lag(struct(position + 1, points))
        .over(mark_window)
        .eqNullSafe(struct(position, points))
    )
    # Marks compress so well that, without the hint, Spark would choose them as the build side.
    upload_sequence = history.join(next_uploads, [*EXAM_KEY, "position"], "left").hint(
        "shuffle_hash"
    )
    marks = marks.select("upload_id", "candidate_id", "item_id", points)
    sequenced_marks = repartition_by_size(marks, ["upload_id"], n_marks).join(
        upload_sequence, "upload_id"
    )
    return (
        repartition_by_size(sequenced_marks, CANDIDATE_KEY, n_marks)
        .withColumn("opens", ~is_unchanged)
        .withColumn("version", count_if("opens").over(mark_window))
        .groupBy(*mark_key, "version", points)
        .agg(
            min_by("upload_id", position).alias("from_upload_id"),
            min_by("uploaded_at", position).alias("marked_at"),
            max_by("next_id", position).alias("until_upload_id"),
        )
    )
