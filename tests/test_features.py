"""The full training feature table."""

from riskloom.operators.features import feature_columns, training_features
from tests.helpers import transfers


def test_only_narrow_tables_are_kept_between_stages(spark, monkeypatch):
    types = ["PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN"]
    rows = transfers(spark, [(i, types[i % 5], 10.0 * i, 500.0, 500.0 - i, 0.0, 1.0 * i) for i in range(40)])
    widths, keep = [], type(rows).checkpoint

    def checkpoint(frame, *args, **kwargs):
        widths.append(len(frame.columns))
        return keep(frame, *args, **kwargs)

    monkeypatch.setattr(type(rows), "checkpoint", checkpoint)
    table = training_features(rows)
    assert len(feature_columns(table)) == 71 and table.count() == 40
    assert widths and max(widths) < len(rows.columns)
