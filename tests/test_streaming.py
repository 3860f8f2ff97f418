import gzip
import os
import time

from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from meteoflow.streaming.archive_ingest import run_archive_ingest
from tests.golden import A, B, BATCH1_LINES, C, listed_df, stations_df


def _write_gz(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_gzip_archives_stream_into_daily_and_resume(spark):
    run = new_run_dir(spark, "test-gz-stream")
    landing = f"{run}/landing"
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    os.makedirs(local)
    now = time.time()
    _write_gz(local, "2010.csv.gz", BATCH1_LINES, now - 100)
    store = TableStore(spark, f"{run}/tables")
    store.init_tables(stations=stations_df(spark))
    listed = listed_df(spark, [A, B, C])
    first = run_archive_ingest(store, landing, f"{run}/ckpt", listed, stations_df(spark), ["2"], gzip_files=True)
    assert first.merged == ["2010.csv.gz"] and first.failed_file is None
    assert store.read_daily().count() == 6
    # A later archive corrects A's high and adds a failing archive after it.
    _write_gz(local, "2010.upd01.csv.gz", ["USC00000101,20100124,TMAX,111,,,0,0700"], now - 50)
    _write_gz(local, "2011.csv.gz", ["USC00000101,20110230,TMAX,1,,,0,0700"], now - 10)
    second = run_archive_ingest(store, landing, f"{run}/ckpt", listed, stations_df(spark), ["2"], gzip_files=True)
    assert second.merged == ["2010.csv.gz", "2010.upd01.csv.gz"] and second.failed_file == "2011.csv.gz"
    tmax = {(r.station_id, str(r.obs_date), r.obs_minute): r.tmax for r in store.read_daily().collect()}
    assert tmax[(A, "2010-01-24", 420)] == 111 and len(tmax) == 6
