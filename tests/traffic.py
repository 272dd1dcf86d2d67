"""Shuffle metrics for testing that jobs avoid unnecessary data movement."""


def measure_shuffle_bytes(spark, job):
    """Call `job` and return the number of shuffle bytes written while it ran."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
