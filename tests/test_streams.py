"""Streams equal their batch definitions, and restarts or replays neither lose nor repeat rows."""

import math
import os

import pandas as pd
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.plans import intake, streams, sync
from barlake.streaming import bars as bar_stream
from barlake.streaming import intake as intake_stream
from barlake.streaming import sync as sync_stream_mod
from barlake.tables import INTAKE_PAYLOADS, MARKET_COLUMNS, read_table, table_path


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_stream_equals_batch_and_survives_restart(spark, data_root, workdir, scale):
    root = os.path.join(data_root, scale)
    stored = streams.intake_stream(spark, root, out_dir=workdir)
    batch = intake.validate_required(spark, root)
    assert stored.count() == batch.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert sorted((r.name, r.email) for r in stored.collect()) == sorted((r.name, r.email) for r in batch.collect())
    rejects = spark.read.parquet(f"{workdir}/intake_rejects")
    assert rejects.count() + stored.count() == read_table(spark, root, "intake_payloads").select("seq").distinct().count()
    receipts = spark.read.text(f"{workdir}/intake_receipts")
    n = stored.count()
    assert receipts.count() == n
    # Restart from the same checkpoint: nothing new has landed, so nothing is added.
    intake_stream.start_intake_stream(spark, table_path(root, "intake_payloads"), workdir)
    assert intake_stream.stored_intake(spark, workdir).count() == n
    # Replaying micro-batch 0 rewrites its own output and adds no rows.
    payloads = spark.read.schema(INTAKE_PAYLOADS).parquet(table_path(root, "intake_payloads"))
    intake_stream.process_intake_batch(spark, payloads, 0, workdir)
    assert intake_stream.stored_intake(spark, workdir).count() == n


def test_intake_stream_skips_seqs_of_earlier_batches(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    payloads = spark.read.schema(INTAKE_PAYLOADS).parquet(table_path(root, "intake_payloads"))
    first = payloads.where(F.col("seq") % 2 == 0)
    intake_stream.process_intake_batch(spark, first, 0, workdir)
    intake_stream.process_intake_batch(spark, payloads, 1, workdir)
    stored = intake_stream.stored_intake(spark, workdir)
    assert stored.count() == intake.validate_required(spark, root).count()
    ids = [r.id for r in stored.collect()]
    assert len(set(ids)) == len(ids)
    b0 = spark.read.parquet(f"{workdir}/webhook_data/batch_id=0").agg(F.max("id")).first()[0]
    b1 = spark.read.parquet(f"{workdir}/webhook_data/batch_id=1").agg(F.min("id")).first()[0]
    assert b1 > b0, "ids of a batch are above every id of earlier batches"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_stream_equals_batch_merge(spark, data_root, workdir, scale):
    root = os.path.join(data_root, scale)
    streamed = streams.sync_stream(spark, root, out_dir=workdir)
    batch = sync.merged_sync(spark, root)
    a = sorted(streamed.collect(), key=lambda r: r.id)
    b = sorted(batch.collect(), key=lambda r: r.id)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and math.isnan(u) and math.isnan(v)), (x, y)
    summaries = sync_stream_mod.cycle_summaries(spark, workdir)
    assert sorted(map(tuple, summaries.collect())) == sorted(map(tuple, sync.run_summaries(spark, root).collect()))


def _sequential_bar_load(spark, root):
    """Apply each extraction's transformed rows, in extraction order, as one upsert after another."""
    ext = ind.extraction_indicators(read_table(spark, root, "bar_extracts")).toPandas()
    stored = read_table(spark, root, "market_bars").toPandas()
    state = {}
    for r in stored.itertuples(index=False):
        state[(r.symbol, r.date)] = dict(r._asdict(), _new=False)
    max_id = int(stored["id"].max())
    values = ["open", "high", "low", "close", "volume", "daily_return", "volatility", "price_range",
              "price_range_pct", "ma_5", "ma_10"]
    for _, group in ext.sort_values("extracted_at", kind="mergesort").groupby("extracted_at", sort=True):
        for r in group.itertuples(index=False):
            key = (r.symbol, r.date)
            row = r._asdict()
            if key in state and state[key]["symbol"] is not None:
                state[key].update({c: row[c] for c in values})
            else:
                max_id += 1
                state[key] = dict(row, id=max_id, _new=True)
    return state


def _compare_bar_tables(result, state):
    got = {(r.symbol, r.date): r for r in result.collect()}
    assert set(k for k in got if k[0] is not None) == set(k for k in state if k[0] is not None)
    for key, exp in state.items():
        if key[0] is None:
            continue
        row = got[key].asDict()
        for c in MARKET_COLUMNS:
            if c in ("id", "loaded_at"):
                continue
            a, b = row[c], exp[c]
            if b is None or (isinstance(b, float) and math.isnan(b)) or (b is pd.NaT):
                assert a is None or (isinstance(a, float) and math.isnan(a)), (key, c, a, b)
            elif isinstance(b, float):
                assert a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (key, c, a, b)
            else:
                assert a == (b.to_pydatetime() if hasattr(b, "to_pydatetime") else b), (key, c, a, b)
        if not exp["_new"]:
            assert row["id"] == exp["id"]


def test_bar_stream_equals_sequential_upserts(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    result = streams.bars_stream_load(spark, root, out_dir=workdir)
    _compare_bar_tables(result, _sequential_bar_load(spark, root))
    assert result.select("id").distinct().count() == result.count()


def test_bar_stream_out_of_order_landings(spark, data_root, workdir):
    """Extractions landing newest first, one file per micro-batch, give the same table."""
    root = os.path.join(data_root, "sf0.001")
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(table_path(root, "bar_extracts"))
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    stamps = sorted(set(table.column("extracted_at").to_pylist()), reverse=True)
    halves = [stamps[: len(stamps) // 2], stamps[len(stamps) // 2:]]
    for i, part in enumerate(halves):
        # Files are picked up in modification order; write the newer extractions first.
        mask = pc.is_in(table.column("extracted_at"), value_set=pa.array(part, type=table.schema.field("extracted_at").type))
        pq.write_table(table.filter(mask), os.path.join(landing, f"part-{i}.parquet"))
    out = os.path.join(workdir, "out")
    bar_stream.start_bar_stream(spark, landing, read_table(spark, root, "market_bars"), out, max_files_per_trigger=1)
    _compare_bar_tables(bar_stream.current_bar_table(spark, out), _sequential_bar_load(spark, root))


def test_bar_stream_extraction_in_parts(spark, data_root, workdir):
    """Extractions split over two files, of which one lands again, one file per micro-batch."""
    root = os.path.join(data_root, "sf0.001")
    import pyarrow.parquet as pq
    table = pq.read_table(table_path(root, "bar_extracts"))
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for i, odd in enumerate([1, 0, 1]):
        pq.write_table(table.take(list(range(odd, len(table), 2))), os.path.join(landing, f"part-{i}.parquet"))
    out = os.path.join(workdir, "out")
    bar_stream.start_bar_stream(spark, landing, read_table(spark, root, "market_bars"), out, max_files_per_trigger=1)
    result = bar_stream.current_bar_table(spark, out)
    _compare_bar_tables(result, _sequential_bar_load(spark, root))
    assert result.select("id").distinct().count() == result.count()


def test_sync_stream_rewrites_only_touched_buckets(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(table_path(root, "sync_responses"))
    ids = sorted(table.column("response_id").to_pylist())
    for i, part in enumerate([ids[: len(ids) // 3], ids[len(ids) // 3: 2 * len(ids) // 3], ids[2 * len(ids) // 3:]]):
        mask = pc.is_in(table.column("response_id"), value_set=pa.array(part, type=pa.int64()))
        pq.write_table(table.filter(mask), os.path.join(landing, f"part-{i}.parquet"))
    out = os.path.join(workdir, "out")
    sync_stream_mod.start_sync_stream(spark, landing, read_table(spark, root, "synced_records"), out,
                                      max_files_per_trigger=1)
    streamed = sorted(sync_stream_mod.current_sync_table(spark, out).collect(), key=lambda r: r.id)
    batch = sorted(sync.merged_sync(spark, root).collect(), key=lambda r: r.id)
    assert len(streamed) == len(batch)
    for x, y in zip(streamed, batch):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and math.isnan(u) and math.isnan(v)), (x, y)
    # A later pull with one made-up record touches one bucket; the other buckets keep their files.
    table_dir = os.path.join(out, "sync_data")
    before = {b: sorted(os.listdir(os.path.join(table_dir, b))) for b in os.listdir(table_dir) if b.startswith("id_bucket=")}
    one = spark.createDataFrame([(999999, "https://feed.example.net/p", pd.Timestamp("2025-01-01 00:00:00").to_pydatetime(),
                                  200, '[{"id": 1, "name": "later", "value": 1, "status": "active"}]')],
                                "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string")
    sync_stream_mod.process_sync_batch(spark, one, 99, out)
    after = {b: sorted(os.listdir(os.path.join(table_dir, b))) for b in os.listdir(table_dir) if b.startswith("id_bucket=")}
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1
    assert {r.id: r.name for r in sync_stream_mod.current_sync_table(spark, out).collect()}["1"] == "later"


def test_bar_batch_replay_keeps_ids_unique(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    path = os.path.join(workdir, "market_data")
    bar_stream.init_state(spark, read_table(spark, root, "market_bars"), path)
    extracts = read_table(spark, root, "bar_extracts")
    bar_stream.process_bar_batch(spark, extracts, 0, path)
    first = bar_stream.current_bar_table(spark, workdir).count()
    bar_stream.process_bar_batch(spark, extracts, 0, path)
    again = bar_stream.current_bar_table(spark, workdir)
    assert again.count() == first
    assert again.select("id").distinct().count() == first
