from geopadron.sources.commits import OutputFolder
from geopadron.streaming.batches import REPLAY_BATCHES, commit_each_batch, replay_table
from tests.support import collect_sorted_rows


def test_batch_count_does_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("geopadron.streaming.batches.MAX_ROWS_PER_FILE", 2)
    row_count = 10 * spark.sparkContext.defaultParallelism + 1
    spark.range(row_count).write.parquet(path := str(tmp_path / "table"))
    store = OutputFolder(spark, str(tmp_path / "out"))
    stream = replay_table(path, store)
    commit_each_batch(
        stream, store, lambda batch_df, commit: commit.write("rows", batch_df)
    ).awaitTermination()
    assert collect_sorted_rows(store.read_all("rows")) == [
        (n,) for n in range(row_count)
    ]
    assert len(store.commits()) == REPLAY_BATCHES
