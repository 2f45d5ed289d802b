from reelwright.runtime.staging import save_and_reload
from reelwright.runtime.storage import Storage
from reelwright.sinks.files import write_files
from tests.support import LARGE_TEXT_BYTES, LARGE_TEXT_SQL, values

NUM_ROWS = 2000


def test_parquet_output_compresses_large_text(spark, tmp_path):
    texts_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        f"{LARGE_TEXT_SQL} AS text"
    )
    assert values(save_and_reload(texts_df, f"{tmp_path}/staged"), "text") == values(
        texts_df, "text"
    )
    write_files(texts_df, f"{tmp_path}/written", "parquet")
    for name in ("staged", "written"):
        assert (
            Storage(spark).size_in_bytes(f"{tmp_path}/{name}")
            < 0.7 * NUM_ROWS * LARGE_TEXT_BYTES
        )
