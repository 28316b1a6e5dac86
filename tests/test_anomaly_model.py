"""Anomaly model: held-out recall of injected price spikes and a low false-alarm rate."""

import datetime as dt
import math
import random

from pregao.operators.quotes import price_anomaly_model


def test_injected_spikes_are_flagged_in_the_held_out_period(spark):
    # Made-up price series: two assets on a gentle random walk, with spikes injected late.
    rng = random.Random(7)
    rows, spikes = [], set()
    start = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)
    rid = 0
    for asset in ("aaa", "bbb"):
        price = 100.0
        for i in range(3000):
            price *= math.exp(rng.gauss(0, 0.002))
            quoted = price
            rid += 1
            if i > 2500 and i % 97 == 0:
                quoted = price * 1.2
                spikes.add(rid)
            rows.append((rid, asset, "usd", start + dt.timedelta(minutes=i), quoted))
    valid = spark.createDataFrame(rows, "response_id long, asset string, vs_currency string, "
                                        "captured_at timestamp, preco double")
    scored = price_anomaly_model(valid, train_fraction=0.8, threshold=6.0).collect()
    test = [r for r in scored if r["conjunto"] == "teste"]
    flagged = {r["response_id"] for r in test if r["anomalia"]}
    # The quote after a spike jumps back, so it is flagged too; count only spike recall and
    # alarms that are neither a spike nor right after one.
    after = {s + 1 for s in spikes}
    assert spikes <= flagged
    false_alarms = flagged - spikes - after
    assert len(false_alarms) <= 0.01 * len(test)
