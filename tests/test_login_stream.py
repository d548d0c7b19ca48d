from datetime import datetime

from sparkids.streaming.logins import cleaned_logins, start_login_cleaning

_SCHEMA = (
    "login_id long, logged_at timestamp, received_at timestamp, username string, ip_address string, "
    "login_attempts long, failed_attempts long, success string"
)


def _run(spark, folder):
    stream = spark.readStream.schema(_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
    query = start_login_cleaning(stream, f"{folder}/out", f"{folder}/checkpoint")
    query.processAllAvailable()
    query.stop()


def test_late_files_and_restarts_keep_every_event_once(spark, tmp_path):
    event = lambda i, hour: (i, datetime(2026, 3, 1, 1), datetime(2026, 3, 2, hour), "u", "1.1.1.1", 1, 0, " Yes ")
    arrivals = [[event(1, 9)], [event(2, 12), event(1, 9)], [event(3, 5), event(3, 5)], [event(2, 12), event(4, 1)]]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        if i != 1:
            _run(spark, tmp_path)
    assert sorted((r.login_id, r.success) for r in cleaned_logins(spark, f"{tmp_path}/out").collect()) == [(i, 1) for i in (1, 2, 3, 4)]
