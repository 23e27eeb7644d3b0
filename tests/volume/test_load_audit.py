from ordermart.feeds import ITEMS
from ordermart.jobs.load_audit import audit_items
from tests.support import rows


def test_audit_flags_deferred_items_without_rescanning_staged_table(messy_lake):
    candidates_df = messy_lake.staged_tables()[ITEMS].filter("order_item_id = 1")
    audit_df = audit_items(messy_lake, candidates_df, offered_in_run=0)
    assert set(rows(audit_df, "order_item_id = 1", "waited")) == {
        (True, True),
        (False, False),
    }
    assert not [path for path in audit_df.inputFiles() if ITEMS.staged_table in path]
