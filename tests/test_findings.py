"""Test that diagnostics and models detect injected faults and patterns."""

from tests.support import LANDED_AT, car_path
from zonetally.models import outliers, reject_risk, routes, volume
from zonetally.operators import diagnosis, row_diff, similarity
from zonetally.plans import failures

HEADER = "vehicle_id,vehicle_code,price"
RECORDS = [f"{number},C{number},{100 + number}" for number in range(1, 11)]


def text(lines: list[str]) -> str:
    return "".join(f"{line}\n" for line in lines)


def get_error_path(day: int, market: str = "north") -> str:
    return f"{market}/CARS/DAILY/Errors/202503{day:02d}_CAR.csv"


def test_diagnoses_root_causes(spark, snapshot):
    def add_delivery(market, stated=10, raw=RECORDS, cert=None, loaded=None, day=10):
        cert = raw if cert is None else cert
        snapshot.manifest(car_path(day, market), stated)
        for zone, lines in (
            ("RAW", raw),
            ("CERT", cert),
            ("ANALYTIC", [HEADER, *cert]),
        ):
            snapshot.file(zone, car_path(day, market), text(lines))
        rows = cert if loaded is None else loaded
        snapshot.loaded(market, "cars", [row.split(",") for row in rows])

    injected_faults = {
        ("SOURCE>RAW", "wrong_manifest"): {"stated": 11},
        ("SOURCE>RAW", "unusable_manifest"): {"stated": "ten"},
        ("SOURCE>RAW", "double_load"): {"raw": RECORDS * 2},
        ("SOURCE>RAW", "cut_transfer"): {"raw": [*RECORDS[:5], "6,C"]},
        ("SOURCE>RAW", "cut_transfer", "at a record's end"): {"raw": RECORDS[:5]},
        ("SOURCE>RAW", "cut_transfer_or_wrong_manifest"): {"raw": RECORDS[:5]},
        ("RAW>CERT", "cut_transfer"): {"cert": [*RECORDS[:5], "6,C"]},
        ("RAW>CERT", "double_load"): {"cert": RECORDS * 2},
        ("RAW>CERT", "shifted_columns"): {
            "cert": [f"x,{record}" for record in RECORDS]
        },
        ("RAW>CERT", "altered_values"): {"cert": [f"{record}.5" for record in RECORDS]},
        ("RAW>CERT", "silent_loss"): {"cert": RECORDS[1:]},
        ("RAW>CERT", "rejects"): {"cert": RECORDS[1:]},
        ("ANALYTIC>WAREHOUSE", "stale_load"): {"loaded": ["7,old,1"]},
        ("ANALYTIC>WAREHOUSE", "double_load"): {"loaded": RECORDS * 2},
        ("ANALYTIC>WAREHOUSE", "repeated_records"): {"loaded": RECORDS + RECORDS[:1]},
        ("ANALYTIC>WAREHOUSE", "foreign_rows"): {
            "loaded": [f"9{record}" for record in RECORDS]
        },
        ("ANALYTIC>WAREHOUSE", "altered_values"): {
            "loaded": [*RECORDS[:9], "10,C10,0"]
        },
        ("ANALYTIC>WAREHOUSE", "empty_load"): {"loaded": []},
        ("ANALYTIC>WAREHOUSE", "incomplete_load"): {"loaded": RECORDS[:8]},
    }
    for finding, overrides in injected_faults.items():
        add_delivery(" ".join(finding), **overrides)
    for market_with_history in (
        "SOURCE>RAW wrong_manifest",
        "SOURCE>RAW cut_transfer at a record's end",
    ):
        add_delivery(market_with_history, loaded=[], day=9)
    add_delivery("sound")
    add_delivery(
        "ANALYTIC>WAREHOUSE stale_load", stated=1, raw=["7,old,1"], loaded=[], day=9
    )
    reject_text = text([f"{RECORDS[0]},Failed null check"])
    snapshot.lines(
        "reject_lines", "RAW", get_error_path(10, "RAW>CERT rejects"), reject_text
    )
    actual = diagnosis.diagnose_discrepancies(snapshot.lake(spark)).collect()
    expected = [
        (car_path(10, " ".join(finding)), *finding[:2]) for finding in injected_faults
    ]
    expected.append(
        (car_path(9, market_with_history), "ANALYTIC>WAREHOUSE", "superseded")
    )
    assert sorted((row.path, row.hop, row.cause) for row in actual) == sorted(expected)


def test_dissimilar_file_gets_low_confidence_route_suggestion(spark, snapshot):
    snapshot.file("RAW", car_path(), text(RECORDS))
    snapshot.file("RAW", "alike.csv", text(RECORDS[2:]))
    snapshot.file(
        "RAW",
        "unlike.csv",
        "a\nB,b\nc-,C,c\nd.,d-,D,d\ne/,e.,e-,E,e\nf+,f/,f.,f-,F,f\n",
    )
    similar, dissimilar = sorted(routes.suggest_routes(snapshot.lake(spark)).collect())
    assert (similar.suggested_table, dissimilar.suggested_table) == ("cars", "cars")
    assert dissimilar.confidence < 0.2 and similar.confidence > 0.9


def test_templates_suggest_new_markers_and_ignore_data_values(spark, snapshot):
    messages = [
        "Failed null check",
        "failed_null_check",
        'row {}: VIN checksum wrong in "x{}"',
    ]
    lines = [
        f"{n},red roof rail,{message.format(n, n)}"
        for message in messages
        for n in range(5)
    ]
    snapshot.lines("reject_lines", "RAW", get_error_path(1), text(lines))
    templates = failures.failure_message_templates(spark, snapshot.write()).collect()
    assert {(row.status, row.marker, row.occurrences) for row in templates} == {
        ("known", "Failed null check", 5),
        ("misspelled", "Failed null check", 5),
        ("new", "VIN checksum wrong in", 5),
    }


def test_outlier_deliveries_rank_first_and_do_not_affect_forecast(spark, snapshot):
    outliers_by_day = {4: [f"{record}000" for record in RECORDS], 9: RECORDS * 30}
    for day in range(1, 10):
        snapshot.file(
            "RAW",
            car_path(day),
            text(outliers_by_day.get(day, RECORDS)),
            LANDED_AT.replace(day=day),
        )
    lake = snapshot.lake(spark)
    ranked = (
        outliers.score_outliers(outliers.build_delivery_features(lake))
        .orderBy("rank")
        .take(2)
    )
    actual = {row.path: row.feature for row in ranked}
    assert actual == {car_path(4): "mean_amount", car_path(9): "records"}
    assert volume.forecast_delivery_volume(lake).first()[-2:] == (300, 10.0)


def test_reject_risk_model_scores_unvalidated_file(spark, snapshot):
    invalid_records = [f"{number},c{number},{100 + number}" for number in range(11, 21)]
    snapshot.file("RAW", car_path(1), text(RECORDS + invalid_records))
    snapshot.lines("reject_lines", "RAW", get_error_path(1), text(invalid_records))
    snapshot.file("CERT", car_path(2), "1,B77,101\n2,b77,101\n")
    lake = snapshot.lake(spark)
    model = reject_risk.train(
        reject_risk.label_records(lake, lake.copies("RAW")), lake.catalog
    )
    scored_df = reject_risk.score(
        reject_risk.build_examples(lake, lake.copies("CERT")), lake.catalog, model
    )
    valid_row, invalid_row = scored_df.orderBy("record_no").collect()
    assert valid_row.risk < 0.5 < invalid_row.risk


def test_large_group_of_duplicate_files_is_paired_in_tiles(
    spark, snapshot, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    for number in range(30):
        snapshot.file(
            "RAW", f"{number:02d}.csv", text(RECORDS if number < 20 else RECORDS[1:])
        )
    pairs = similarity.find_similar_files(snapshot.lake(spark).zones).collect()
    assert sorted(pairs) == [
        (f"{a:02d}.csv", f"{b:02d}.csv", 0.9 if a < 20 <= b else 1.0)
        for a in range(30)
        for b in range(a + 1, 30)
    ]


def test_sample_depends_on_seed_but_not_on_storage_order(spark, snapshot):
    def sample_record_numbers(seed: int) -> set[int]:
        sample_df = row_diff.sample_for_spot_check(snapshot.lake(spark), seed=seed)
        return {row.record_no for row in sample_df.collect()}

    snapshot.file("RAW", car_path(), "1\n" * 500)
    first_sample = sample_record_numbers(seed=1)
    snapshot.rows["zone_lines"].reverse()
    assert (
        sample_record_numbers(seed=1) == first_sample != sample_record_numbers(seed=2)
    )
