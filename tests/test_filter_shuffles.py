"""Listings absent from the import ledger and exclusion lists are filtered without being shuffled."""

from reelwright.operators.filters import ImportSources, audit_listings
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
)

NUM_ROWS = 4000


def test_shuffles_only_listings_that_may_match_ledger_or_exclusions(spark):
    id_exprs = {
        "uid": "if(id < 3500, 'u' || id, NULL)",
        "serial_parent_id": "'p' || id div 100",
    }
    sources = ImportSources(
        provider_catalog=generate_table(
            spark,
            "provider_catalog",
            NUM_ROWS,
            row_no="id",
            plot=LARGE_TEXT_SQL,
            **id_exprs
        ),
        import_ledger=generate_table(
            spark, "import_ledger", 201, uri="if(id < 200, 'u' || id % 100, NULL)"
        ),
        id_corrections=generate_table(spark, "id_corrections", 0, row_no="id"),
        excluded_uids=generate_table(
            spark, "excluded_uids", 100, uid="'u' || (id + 50)"
        ),
        excluded_parents=generate_table(
            spark, "excluded_parents", 3, parent_id="if(id = 0, 'p39', 'p1')"
        ),
    )
    expected = ["imported"] * 100 + ["excluded_uid"] * 50 + ["excluded_parent"] * 50
    expected += ["kept"] * 3700 + ["excluded_parent"] * 100
    with session_settings(spark, NO_BROADCAST_CONF):
        audited_df = audit_listings(sources)
        assert sorted(
            map(tuple, audited_df.select("row_no", "outcome").collect())
        ) == list(enumerate(expected))
        assert (
            measure_shuffle_bytes(spark, audited_df) < NUM_ROWS * LARGE_TEXT_BYTES / 3
        )
