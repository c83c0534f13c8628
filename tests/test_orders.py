"""Order dates in every format against a plain parser, and join strategies that agree."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from strata.plans.orders import JOIN_HINTS, order_date_formats, supplier_nation_join

FORMATS = ["%Y-%m-%d %H:%M:%S", None, "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%Y%m%d"]
SHAPES = [r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", r"\d{4}-\d\d-\d\d", r"\d\d/\d\d/\d{4}",
          r"\d\d/\d\d/\d{4}", r"\d{8}"]


def parsed(text: str | None) -> tuple:
    text = (text or "").strip(" ")
    for i, (shape, form) in enumerate(zip(SHAPES, FORMATS, strict=True), 1):
        if re.fullmatch(shape, text, re.ASCII):
            try:
                if form:
                    return dt.datetime.strptime(text, form), i
                return dt.datetime.fromisoformat(text).astimezone(dt.UTC).replace(tzinfo=None), i
            except ValueError:
                pass
    if re.fullmatch(r"-?\d+", text, re.ASCII) and -62_135_596_800_000 <= int(text) <= 253_402_300_799_999:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text)), 7
    return None, None


def test_date_formats(spark, sf, tmp_path):
    made = ["03/04/2026", "03/24/2026", "20261399", "2026-02-30", "2026-01-01 10:00:60", "0000-01-01", " 2026-01-02T03:04:05.5+02:00 ", "2026-01-02T03:04:05Z",
            "-1", "99999999999999999999", "2026-1-2", "٢٠٢٦-٠١-٠١", "", None, "soon", "2026-01-02T03:04:05", "2024-02-29", "2026-01-01 24:00:00",
            "2026-01-01\n", "20260101\n", "1000\n", "01/02/2026\r\n"]
    rows = spark.read.parquet(f"{sf}/order_imports.parquet").select("import_id", "ordered_at").union(
        spark.createDataFrame([(-i, t) for i, t in enumerate(made, 1)], "import_id long, ordered_at string"))
    rows.write.parquet(f"{tmp_path}/order_imports.parquet")
    texts = {r.import_id: r.ordered_at for r in rows.collect()}
    for r in order_date_formats(spark, str(tmp_path)).collect():
        assert (r.order_ts, r.format) == parsed(texts[r.import_id]), texts[r.import_id]


@pytest.mark.parametrize("strategy", JOIN_HINTS)
def test_join_strategies_agree(spark, tiny, strategy):
    assert sorted(supplier_nation_join(spark, tiny, strategy).collect()) == sorted(supplier_nation_join(spark, tiny).collect())
