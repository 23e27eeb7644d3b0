from ordermart.feeds import SELLERS
from ordermart.operators import merge
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize
from tests.support import rows


def test_key_prefilter_preserves_null_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr("ordermart.operators.sieve.WORTHWHILE_BYTES", 0)
    schema = "id string, number int"
    existing_rows = [("a", 1)]
    new_rows = [(None, None), ("a", None), ("a", 2), ("a", 2)]
    incoming_df = materialize(
        literal_rows(spark, schema, existing_rows + new_rows), "incoming"
    )
    stored_df = literal_rows(spark, schema, existing_rows * 2 + new_rows[:2])
    assert (
        rows(merge.filter_new_wide_rows(incoming_df, stored_df, ["id", "number"]))
        == new_rows
    )
