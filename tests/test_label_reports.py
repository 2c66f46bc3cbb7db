"""Week-over-week growth, label stability and prediction-label agreement on small rows built
here, checked against plain Python versions of the same rules; odd rows (gaps, zero and negative
weeks, null labels and groups, ties, cities without a group, repeated predictions, a hot city)
included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from channelscope.config import DEFAULT_CONFIG
from channelscope.plans.evaluation import prediction_label_agreement
from channelscope.plans.features import label_stability, optimal_channel_switches
from channelscope.plans.sales import channel_sales_growth
from conftest import rows_of

MONDAY = dt.date(2024, 1, 1)


def _week(i: int) -> dt.date:
    return MONDAY + dt.timedelta(days=7 * i)


def test_growth_compares_with_the_calendar_week_before(spark):
    channels = DEFAULT_CONFIG.channels
    zeros = {f"{c}_sales": 0.0 for c in channels}
    rows = [
        {"week_start": _week(0), "city_id": 1, **zeros, "ecommerce_sales": 100.0, "horeca_sales": -50.0},
        {"week_start": _week(1), "city_id": 1, **zeros, "ecommerce_sales": 150.0, "horeca_sales": -10.0},
        # week 2 has no row: week 3 must not be compared with week 1
        {"week_start": _week(3), "city_id": 1, **zeros, "ecommerce_sales": 90.0},
        {"week_start": _week(1), "city_id": 2, **zeros, "qcommerce_sales": 5.0},
    ]
    weekly = spark.createDataFrame(rows).select("week_start", "city_id", *[f"{c}_sales" for c in channels])
    got = {(r.week_start, r.city_id, r.channel): r for r in channel_sales_growth(weekly).collect()}
    assert len(got) == 4 * len(channels)
    e1 = got[(_week(1), 1, "ecommerce")]
    assert (e1.prev_sales, e1.sales_change, e1.sales_growth) == (100.0, 50.0, 0.5)
    h1 = got[(_week(1), 1, "horeca")]
    assert (h1.prev_sales, h1.sales_change, h1.sales_growth) == (-50.0, 40.0, 0.8)
    g1 = got[(_week(1), 1, "general_trade")]
    assert (g1.prev_sales, g1.sales_change, g1.sales_growth) == (0.0, 0.0, None)
    e3 = got[(_week(3), 1, "ecommerce")]
    assert (e3.prev_sales, e3.sales_change, e3.sales_growth) == (None, None, None)
    assert got[(_week(1), 2, "qcommerce")].prev_sales is None


def _stability_by_hand(labels, groups):
    by_city = defaultdict(list)
    for week, city, label in labels:
        if label is not None:
            by_city[city].append((week, label))
    out = {}
    for city, weeks in by_city.items():
        key = groups.get(city, (None, None))
        seq = [label for _, label in sorted(weeks)]
        g = out.setdefault(key, {"cities": 0, "weeks": 0, "transitions": 0, "switches": 0, "counts": Counter()})
        g["cities"] += 1
        g["weeks"] += len(seq)
        g["transitions"] += len(seq) - 1
        g["switches"] += sum(a != b for a, b in zip(seq, seq[1:]))
        g["counts"].update(seq)
    rows = []
    for (tier, bracket), g in out.items():
        top_weeks = max(g["counts"].values())
        top = min(c for c, n in g["counts"].items() if n == top_weeks)
        rate = g["switches"] / g["transitions"] if g["transitions"] else None
        rows.append({"city_tier": tier, "income_bracket": bracket, "cities": g["cities"], "labelled_weeks": g["weeks"],
                     "transitions": g["transitions"], "switches": g["switches"], "switch_rate": rate,
                     "top_channel": top, "top_channel_share": top_weeks / g["weeks"]})
    return rows


def test_label_stability_matches_a_plain_python_count(spark):
    rng = random.Random(7)
    channels = ["ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce"]
    labels = []
    for city in range(1, 41):
        for week in rng.sample(range(30), rng.randint(1, 12)):
            label = None if rng.random() < 0.1 else rng.choice(channels[: rng.randint(1, 5)])
            labels.append((_week(week), city, label))
    # a group with a two-way tie for the top label
    labels += [(_week(0), 90, "horeca"), (_week(1), 90, "ecommerce")]
    tiers = ["Tier 1", "Tier 2", None]
    brackets = ["Low", "High", None]
    groups = {city: (rng.choice(tiers), rng.choice(brackets)) for city in range(1, 35)}
    groups[90] = ("Tier 3", "Low")
    label_df = spark.createDataFrame(labels, "week_start date, city_id bigint, optimal_channel string")
    group_df = spark.createDataFrame([(c, t, b) for c, (t, b) in groups.items()],
                                     "city_id bigint, city_tier string, income_bracket string")
    got = label_stability(label_df, group_df)
    want = _stability_by_hand(labels, groups)
    assert rows_of([r.asDict() for r in got.collect()], got.columns) == rows_of(want, got.columns)
    tie = [r for r in want if r["city_tier"] == "Tier 3"][0]
    assert tie["top_channel"] == "ecommerce" and tie["top_channel_share"] == 0.5


def test_label_stability_adds_up_to_the_per_city_switches(spark):
    labels = spark.createDataFrame(
        [(_week(0), 1, "horeca"), (_week(1), 1, "horeca"), (_week(2), 1, "qcommerce"), (_week(5), 1, "horeca"),
         (_week(0), 2, None), (_week(3), 2, "ecommerce")],
        "week_start date, city_id bigint, optimal_channel string")
    groups = spark.createDataFrame([(1, "Tier 1", "Low")], "city_id bigint, city_tier string, income_bracket string")
    per_city = {r.city_id: r for r in optimal_channel_switches(labels).collect()}
    got = {(r.city_tier, r.income_bracket): r for r in label_stability(labels, groups).collect()}
    assert got[("Tier 1", "Low")].switches == per_city[1].switches == 2
    assert got[("Tier 1", "Low")].transitions == 3
    assert got[(None, None)].cities == 1 and got[(None, None)].switch_rate is None


def test_prediction_label_agreement_counts_every_prediction_once(spark):
    rng = random.Random(11)
    channels = ["E-commerce_Channel", "General_Trade", "HoReCa", "Modern_Trade", "Q_Commerce"]
    labels = {(_week(w), c): (None if rng.random() < 0.1 else rng.choice(channels))
              for w in range(6) for c in range(1, 6) if rng.random() < 0.8}
    preds = []
    for pid in range(400):
        # city 1 is a hot city holding most predictions; week 7 has no labels at all
        city = 1 if rng.random() < 0.6 else rng.randint(1, 6)
        predicted = None if rng.random() < 0.05 else rng.choice(channels)
        row = (pid, "channel-model", rng.randint(1, 3), _week(rng.choice([0, 1, 2, 3, 4, 5, 7])), city, predicted)
        preds.append(row)
        if rng.random() < 0.1:
            preds.append(row)  # an exact repeat of the same prediction
    schema = ("prediction_id bigint, model_name string, model_version bigint, week_start date, city_id bigint, "
              "predicted_channel string")
    pred_df = spark.createDataFrame(preds, schema)
    label_df = spark.createDataFrame([(w, c, lab) for (w, c), lab in labels.items()],
                                     "week_start date, city_id bigint, optimal_channel string")
    want = {}
    for pid, name, version, week, city, predicted in {r[0]: r for r in preds}.values():
        if predicted is None:
            continue
        label = labels.get((week, city))
        n = want.setdefault((name, version), [0, 0, 0])
        n[0] += 1
        n[1] += label is not None
        n[2] += label is not None and label == predicted
    got = {(r.model_name, r.model_version): [r.predictions, r.matched, r.agree, r.agreement]
           for r in prediction_label_agreement(pred_df, label_df).collect()}
    assert set(got) == set(want)
    for key, (p, m, a) in want.items():
        assert got[key][:3] == [p, m, a]
        assert got[key][3] == (a / m if m else None)
