"""Round-trip and validation tests for the supported file formats."""

import pytest

from hazeline.plans.loading import bulk_load
from hazeline.sources.exports import FORMAT_OPTIONS, write_files
from hazeline.sources.store import open_store
from tests.builders import at, bag, reading, to_multiset, table


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_strings_and_timestamps_round_trip(
    spark, exports, tmp_path, file_format
):
    texts = [
        "",
        " padded ",
        None,
        "Σίλα",
        'a "quoted", text',
        "two\nlines",
        "back\\slash",
    ]
    rows = [
        reading(str(n), -n, at(microseconds=n), text) for n, text in enumerate(texts)
    ]
    original_df = table(
        spark, "readings", [*rows, reading("untimed", 99999999.99, None)]
    )
    write_files(original_df, tmp_path / "out", file_format)
    loaded_df = bulk_load(spark, exports(), "readings", tmp_path / "out", file_format)
    assert bag(loaded_df) == bag(original_df)


@pytest.mark.parametrize(
    "header, time",
    [("user_id,location_id", "yesterday"), ("location_id,user_id", r"\N")],
)
def test_schema_mismatch_leaves_table_unchanged(
    spark, exports, store_dir, tmp_path, header, time
):
    data_dir = exports()
    valid_csv = tmp_path / "good.csv"
    invalid_csv = tmp_path / "bad.csv"
    valid_csv.write_text(
        "user_id,location_id,subscribed_at\nana,north,2025-04-01 00:00:00\n"
    )
    invalid_csv.write_text(f"{header},subscribed_at\nbo,south,{time}\n")
    bulk_load(spark, data_dir, "subscriptions", valid_csv, store_dir=store_dir)
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        bulk_load(spark, data_dir, "subscriptions", invalid_csv, store_dir=store_dir)
    stored_df = open_store(spark, data_dir, store_dir)["subscriptions"]
    assert bag(stored_df) == to_multiset(("ana", "north", at()))
