"""The scoring chain against plain Python on made-up rows: affinity, impact, demographic, market, combined, label."""

import datetime as dt
import os

import pytest

from channelscope import jobs
from channelscope.config import DEFAULT_CONFIG
from channelscope.plans.competitors import competitor_sentiment_impact, weekly_pair_impacts
from channelscope.plans.scores import channel_affinity, score_rows

CHANNELS = ["ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce"]
LABELS = ["E-commerce_Channel", "General_Trade", "HoReCa", "Modern_Trade", "Q_Commerce"]
# The weights and brands that the scores promise, stated apart from the library's settings.
DEMOGRAPHIC = {"income_low": 0.1, "income_upper_middle": 0.2, "income_high": 0.3, "age_18_25_share": 0.2, "age_26_35_share": 0.2,
               "age_36_45_share": 0.1, "age_46_55_share": 0.1, "age_55_plus_share": 0.1}
IMPACTS = {
    "ecommerce": ["impact_ecommerce_cartwise_basics", "impact_ecommerce_brightgrove", "impact_ecommerce_fieldfresh_pulp"],
    "general_trade": ["impact_general_trade_brightgrove", "impact_general_trade_paperlane"],
    "horeca": ["impact_horeca_nectarra", "impact_horeca_brightgrove", "impact_horeca_paperlane"],
    "modern_trade": ["impact_modern_trade_nectarra", "impact_modern_trade_brightgrove"],
    "qcommerce": ["impact_qcommerce_brightgrove", "impact_qcommerce_tropiq"],
}


def scaled(rows, column):
    known = [r[column] for r in rows if r[column] is not None]
    low, span = min(known), (max(known) - min(known)) or 1
    return [None if r[column] is None else (r[column] - low) / span for r in rows]


def total(*terms):
    """A weighted sum that is null if one part is."""
    return None if any(x is None for _, x in terms) else sum(w * x for w, x in terms)


def test_affinity_weighs_share_and_frequency(spark):
    rows = [{"city_id": k, **{f"share_{c}": (k * (i + 2)) % 7 / 7 for i, c in enumerate(CHANNELS)},
             **{f"frequency_{c}": 3.0 if c == "horeca" else float(k * k % (i + 3)) for i, c in enumerate(CHANNELS)}} for k in range(1, 6)]
    got = {r.city_id: r for r in channel_affinity(spark.createDataFrame(rows)).collect()}
    for c in CHANNELS:
        for r, share, frequency in zip(rows, scaled(rows, f"share_{c}"), scaled(rows, f"frequency_{c}")):
            assert got[r["city_id"]][f"affinity_{c}"] == pytest.approx(0.3 * share + 0.7 * frequency)


def test_scores_and_label(spark):
    inputs = [*DEMOGRAPHIC, *[i for group in IMPACTS.values() for i in group], *[f"{c}_sales" for c in CHANNELS], *[f"affinity_{c}" for c in CHANNELS]]
    rows = [{"row": k, **{c: float((k + 1) * (i + 3) * 37 % 101) for i, c in enumerate(inputs)}} for k in range(12)]
    for r in rows:
        r["age_55_plus_share"] = 0.25  # a constant column scales to 0
    rows[3] |= {c: None for c in DEMOGRAPHIC}  # a city missing from the master table
    rows[4] |= {i: None for group in IMPACTS.values() for i in group}  # a week without signals
    rows[5]["impact_horeca_nectarra"] = None  # the mean skips it
    rows[6]["affinity_qcommerce"] = None
    schema = "row long, " + ", ".join(f"{c} double" for c in inputs)
    got = {r.row: r for r in score_rows(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()}
    mm = {c: scaled(rows, c) for c in inputs}
    labels = set()
    for k in range(len(rows)):
        demographic = total(*[(w, mm[c][k]) for c, w in DEMOGRAPHIC.items()])
        assert got[k].demographic_score == pytest.approx(demographic)
        combined = []
        for c in CHANNELS:
            known = [mm[i][k] for i in IMPACTS[c] if mm[i][k] is not None]
            market = total((0.6, rows[k][f"affinity_{c}"]), (0.4, sum(known) / len(known) if known else None))
            assert got[k][f"market_{c}"] == pytest.approx(market)
            combined.append(total((0.4, market), (0.3, demographic), (0.3, mm[f"{c}_sales"][k])))
            assert got[k][f"combined_{c}"] == pytest.approx(combined[-1])
        present = [(-x, i) for i, x in enumerate(combined) if x is not None]
        assert got[k].optimal_channel == (LABELS[min(present)[1]] if present else None)
        labels.add(got[k].optimal_channel)
    assert None in labels and len(labels) > 3


def test_equal_scores_take_the_first_channel(spark):
    inputs = [*DEMOGRAPHIC, *[i for group in IMPACTS.values() for i in group], *[f"{c}_sales" for c in CHANNELS], *[f"affinity_{c}" for c in CHANNELS]]
    row = spark.createDataFrame([tuple(1.0 for _ in inputs)], ", ".join(f"{c} double" for c in inputs))
    assert score_rows(row).first().optimal_channel == "E-commerce_Channel"


def test_sentiment_impact_counts_copies_once(spark):
    week, later = dt.date(2023, 1, 2), dt.date(2023, 1, 9)
    rows = [  # signal, week, channel, brand, mentions, share of voice, sentiment
        (1, week, "horeca", "Nectarra ", 10, 0.1, -1.0), (2, week, "horeca", "nectarra", 20, 0.3, 0.0), (2, week, "horeca", "nectarra", 20, 0.3, 0.0),
        (3, later, "horeca", "brightgrove", 30, 0.5, 1.0), (4, later, "horeca", "paperlane", 20, None, 1.0)]
    signals = spark.createDataFrame(
        [(i, w, c, b, "made up", m, v, s, None) for i, w, c, b, m, v, s in rows],
        "signal_id long, week_start date, channel string, brand string, source string, mentions_count long, share_of_voice double, "
        "sentiment_score double, captured_at timestamp")
    impact = competitor_sentiment_impact(signals)
    got = {(r.week_start, r.brand): r.impact for r in impact.collect()}
    assert got == {(week, "nectarra"): pytest.approx(0.5 * (0.5 + 0.5)), (later, "brightgrove"): pytest.approx(2.0), (later, "paperlane"): 0.0}
    weeks = {r.week_start: r for r in weekly_pair_impacts(impact).collect()}
    assert weeks[week].impact_horeca_nectarra == pytest.approx(0.5) and weeks[week].impact_horeca_brightgrove == 0
    assert weeks[later].impact_horeca_brightgrove == pytest.approx(2.0)


def test_single_scores_equal_the_full_chain_and_read_only_their_sources(spark, sf_dir, scratch):
    def close(job, columns, *left_out):
        root = f"{scratch}/{job.__name__}"
        os.mkdir(root)
        for name in {"retail_sales", "cities", "consumer_survey", "competitor_signals"} - set(left_out):
            os.symlink(f"{sf_dir}/{name}.parquet", f"{root}/{name}.parquet")
        got, want = ({(r.week_start, r.city_id): r for r in df.select("week_start", "city_id", *columns).collect()} for df in (job(spark, root), whole))
        assert got.keys() == want.keys()
        assert all(got[k][c] == pytest.approx(want[k][c]) for k in want for c in columns)

    whole = jobs.scored_weeks_job(spark, sf_dir, checkpoint=True)
    close(jobs.demographic_score_job, ["demographic_score"], "competitor_signals")
    close(jobs.channel_market_scores_job, [f"market_{c}" for c in DEFAULT_CONFIG.channels], "cities")
