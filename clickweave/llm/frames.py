"""DataFrame utilities shared by the corpus operators."""

import math
import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.spark import override_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_column`` value.

    Ties are broken by the other columns cast to a string, descending. If there are no duplicates, only ids are shuffled.
    """
    df = df.where(F.col(id_column).isNotNull())
    if df.groupBy(F.col(id_column).alias("id")).count().where("count > 1").isEmpty():
        return df
    tiebreaker = F.struct(
        F.lit(0), *(quoted_col(name) for name in df.columns if name != content_column)
    )
    window = Window.partitionBy(id_column).orderBy(
        F.desc_nulls_last(content_column), tiebreaker.cast("string").desc()
    )
    # Spark also applies this window group limit before the shuffle, so a heavily duplicated id does not cause skew.
    rank_column = unique_column_name(df, "rank")
    return (
        df.withColumn(rank_column, F.row_number().over(window))
        .where(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def is_finite_vector(vector: Column | str) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def count_partitions_needed(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def with_shuffle_cleanup(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so Spark deletes shuffle files after each step, unless the session already configures this.

    Steps materialize their results, so the files are never read again. By default Spark may keep them for 30 minutes.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        with override_settings(
            spark,
            (
                {}
                if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
                else {_SHUFFLE_CLEANUP_CONF: "true"}
            ),
        ):
            return job(df, *args, **kwargs)

    return wrapper


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 512 KB for the rest of the session, unless a limit is already configured.

    The default batch is 10,000 text rows, which both the JVM and the Python worker hold off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "512k")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
