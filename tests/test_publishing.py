"""Published extracts hold codes that only the key's owner can compute. Names and keys are made up."""

from __future__ import annotations

import hashlib
import hmac
import io
from contextlib import redirect_stdout

import pytest

from quarterdeck.operators import cleaning
from quarterdeck.plans import publishing
from tests import builders

KEY = b"made-up key for this test"


def _cleaned(spark):
    names = ["Ann  Example ", "ann example", " 　 ", None, "Bo"]
    return {
        "bookings": cleaning.clean_bookings(builders.bookings(spark, [{"reporting_manager": n, "opp_id": f"o{i}"} for i, n in enumerate(names)])),
        "pipeline": cleaning.clean_pipeline(builders.pipeline(spark, [{"reporting_manager": "ANN EXAMPLE", "opp_id": "o1"}])),
        "forecast": cleaning.clean_forecast(builders.forecast(spark, [{"manager": "bo "}])),
        "targets": cleaning.clean_targets(builders.targets(spark, [{}])),
    }


@pytest.mark.parametrize("key", [KEY, KEY * 5])
def test_codes_are_keyed_hashes(spark, tmp_path, key):
    rows = publishing.publish(publishing.without_names(spark, _cleaned(spark), key), str(tmp_path))
    found = {(r["dataset"], r["row_index"]): r for r in rows.collect()}

    def code(text: str) -> str:
        return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    assert [found["bookings", i]["manager_code"] for i in range(5)] == [code("ann example")] * 2 + [None] * 2 + [code("bo")]
    assert found["pipeline", 0]["manager_code"] == code("ann example") and found["forecast", 0]["manager_code"] == code("bo")
    assert found["pipeline", 0]["opp_code"] == found["bookings", 1]["opp_code"] == code("o1")
    assert found["targets", 0]["manager_code"] is None
    assert {p.name for p in tmp_path.iterdir()} == set(publishing.PUBLISHED)
    text = "".join(p.read_text() for p in tmp_path.rglob("*.csv")).lower()
    assert "example" not in text and "acme" not in text


def test_plans_do_not_show_the_key(spark):
    rows = publishing.without_names(spark, _cleaned(spark), KEY)["bookings"]
    rows.collect()
    with redirect_stdout(io.StringIO()) as shown:
        rows.explain("extended")
    inner = bytes(b ^ 0x36 for b in KEY)
    assert not any(x in shown.getvalue().lower() for x in (KEY.decode(), KEY.hex(), inner.hex()))
