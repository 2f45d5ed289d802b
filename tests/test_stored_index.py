from reelwright.functions.similarity import Threshold
from reelwright.operators.title_index import store_index
from tests.support import values
from tests.test_title_joins import make_queries_df


def test_postings_are_built_once_and_only_for_selective_searches(spark, tmp_path):
    entries_df = spark.range(2000).selectExpr(
        "'movie' AS content_type",
        "md5(string(id)) AS entry_key",
        "struct(string(id) AS id) AS entry",
    )
    index = store_index(entries_df, Threshold(), str(tmp_path))
    backfill_df = entries_df.withColumnRenamed("entry_key", "query_key")
    assert values(index.around(backfill_df), "entry.id") == values(
        entries_df, "entry.id"
    )
    assert not (tmp_path / "postings").exists()
    for row in entries_df.head(2):
        assert values(
            index.around(make_queries_df(spark, [row.entry_key])), "entry.id"
        ) == [row.entry.id]
    assert index.postings.version() == 0
