"""Beds, outbreaks, coverage at admission, deliveries, late records, reach,
names and intervals on small tables that the tests make up, against the plain
way to compute each."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from vaxspark import schemas
from vaxspark.operators import hospital, monitoring, names, reach, registry, stats
from vaxspark.plans import tables
from vaxspark.plans.deliveries import store_delivery, stored_delivery, update_stored

STAY = {"DIAG_PRINC": "J100", "DT_INTER": "20250501", "DT_SAIDA": "20250501", "uf": "AC", "ano": "2025"}


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def stays(spark, *rows):
    return frame(spark, schemas.ADMISSION_STAYS, [STAY | row for row in rows])


def compact(day: date) -> str:
    return day.strftime("%Y%m%d")


def test_beds_equal_a_count_over_every_day(spark):
    dice, first = random.Random(1), date(2025, 4, 25)
    rows = []
    for _ in range(300):  # a few numbers with many records that overlap, touch or leave gaps
        came = first + timedelta(dice.randrange(40))
        rows.append({"N_AIH": str(dice.randrange(40)), "uf": dice.choice(["AC", "SP"]), "DT_INTER": compact(came), "DT_SAIDA": compact(came + timedelta(dice.randrange(6)))})
    df = hospital.beds_in_use_by_day(stays(spark, *rows, {"uf": "RR", "DIAG_PRINC": "A00"}), "2025-05-01", "2025-05-31")
    found = {(r[0], r.dia): r.pacientes for r in df.collect()}
    days = [date(2025, 5, 1) + timedelta(i) for i in range(31)]
    assert found == {
        (uf, day): len({r["N_AIH"] for r in rows if r["uf"] == uf and r["DT_INTER"] <= compact(day) <= r["DT_SAIDA"]})
        for uf in ("AC", "SP", "RR") for day in days
    }


def test_coverage_counts_earlier_days_only(spark):
    doses = [("AC", "2025-06-02"), ("AC", "2025-06-02"), ("AC", "2025-06-04"), ("SP", "2025-01-01"), (None, "2025-06-01"), ("AC", None)]
    prepared = spark.createDataFrame(doses, "sg_uf_paciente string, day string").withColumn("dt_vacina", F.col("day").cast("date"))
    dim = spark.createDataFrame([("AC", 400), ("SP", 0)], "sg_uf_paciente string, populacao bigint")
    days = ["20250601", "20250602", "20250603", "20250604", "20250604", "20260101", "20250230"]
    given = stays(spark, *({"N_AIH": str(i), "DT_INTER": day} for i, day in enumerate(days)), {"N_AIH": "s", "uf": "SP"}, {"N_AIH": "x", "uf": "XX"})
    found = {r.N_AIH: (r.total_doses, r.cobertura_100k) for r in hospital.coverage_at_admission(prepared, given, dim).collect()}
    assert found == {
        "0": (0, 0.0), "1": (0, 0.0), "2": (2, 500.0), "3": (2, 500.0), "4": (2, 500.0), "5": (3, 750.0), "s": (1, None), "x": (0, None),
    }


def test_outbreaks_equal_a_step_by_step_loop(spark):
    dice, mondays = random.Random(3), [date(2025, 5, 5) + timedelta(7 * i) for i in range(56)]
    series = {uf: [dice.choice([0, 1, 2, 3]) + (12 if uf != "A" and i % 19 in (4, 5, 6) else 0) for i in range(56)] for uf in "ABC"} | {"D": [2] * 56}
    rows = [{"uf": uf, "DT_INTER": compact(mondays[i] + timedelta(n % 7))} for uf, xs in series.items() for i, x in enumerate(xs) for n in range(x)]
    expected = set()
    for uf, xs in series.items():
        mean, deviation, excess, begin, alarm = np.mean(xs), np.std(xs), 0.0, None, None
        for i, x in enumerate([*xs, -math.inf]):
            excess = max(0.0, excess + x - mean - deviation / 2)
            if excess > 0 and begin is None:
                begin = i
            if excess > 5 * deviation and alarm is None:
                alarm = i
            if excess == 0:
                if alarm is not None:
                    expected.add((uf, mondays[begin], mondays[alarm], sum(xs[begin : alarm + 1])))
                begin = alarm = None
    assert len(expected) >= 4
    assert {tuple(r) for r in hospital.outbreak_onsets(stays(spark, *rows)).collect()} == expected


def test_weeks_within_a_period():
    assert hospital.whole_weeks("2025-05-01", "2026-05-31") == (date(2025, 5, 5), date(2026, 5, 25))
    assert hospital.whole_weeks("2025-05-05", "2025-05-12") == (date(2025, 5, 5), date(2025, 5, 5))


def test_fatal_stays_and_their_certificates(spark):
    """All people are made up."""
    dead = {"MORTE": 1, "MUNIC_RES": "120001", "SEXO": "3", "IDADE": 101, "DT_SAIDA": "20250607"}
    death = {"DTOBITO": "07062025", "CODMUNRES": "120001", "SEXO": "2", "IDADE": "501", "CAUSABAS": "J189"}
    given = stays(spark, dead | {"N_AIH": "fits"}, dead | {"N_AIH": "older", "IDADE": 102}, dead | {"N_AIH": "alive", "MORTE": 0}, dead | {"N_AIH": "unknown", "SEXO": "0"})
    deaths = frame(spark, schemas.DEATH_RECORDS, [death, death | {"CAUSABAS": "J110"}, death | {"CAUSABAS": None}, death | {"IDADE": "901"}])
    found = {r.N_AIH: (r.certidoes, r.certidoes_gripe) for r in hospital.fatal_stay_causes(given, deaths).collect()}
    assert found == {"fits": (3, 1), "older": (0, 0), "unknown": (0, 0)}


def test_coverage_effect_equals_a_regression_with_constants(spark):
    dice, states = np.random.default_rng(4), ["AC", "BA", "SP", "RR"]
    months = [(2025, m) for m in range(5, 13)] + [(2026, m) for m in range(1, 6)]
    doses, cases = dice.integers(0, 900, (4, 13)), dice.integers(0, 50, (4, 13))

    def counts(values, name):
        rows = [(s, y, m, int(v)) for s, line in zip(states, values) for (y, m), v in zip(months, line)]
        return spark.createDataFrame(rows, f"sg_uf_paciente string, ano_vacina int, mes int, {name} bigint")

    people = [1000, 2000, 5000, 3000]
    dim = spark.createDataFrame(list(zip(states, people)), "sg_uf_paciente string, populacao bigint")
    args = counts(doses, "total_doses"), counts(cases, "internacoes"), counts(cases * 0, "obitos")
    found = {r.desfecho: r for r in monitoring.coverage_effect(*args, dim).collect()}
    size = np.array(people)[:, None]
    x = (np.hstack([np.zeros((4, 1)), doses.cumsum(axis=1)[:, :-1]]) / size * 100).ravel()
    y = (cases / size * 100_000).ravel()
    design = np.column_stack([x, np.repeat(np.eye(4), 13, axis=0), np.tile(np.eye(13)[:, 1:], (4, 1))])
    fitted, *_ = np.linalg.lstsq(design, y, rcond=None)
    error = math.sqrt(((y - design @ fitted) ** 2).sum() / (52 - 17) * np.linalg.inv(design.T @ design)[0, 0])
    assert (found["internacoes"].n, found["internacoes"].efeito, found["internacoes"].erro_padrao) == (52, pytest.approx(fitted[0]), pytest.approx(error))
    assert (found["obitos"].efeito, found["obitos"].erro_padrao) == (0, 0)
    nothing = monitoring.coverage_effect(args[0].where("mes = 13"), *args[1:], dim).collect()
    assert [(r.n, r.efeito, r.erro_padrao) for r in nothing] == [(52, None, None)] * 2
    assert [r.n for r in monitoring.coverage_effect(*args, dim.limit(0)).collect()] == [0, 0]


def test_final_doses_of_a_small_triangle(spark):
    """Three months whose doses arrive over up to two months more."""
    arrived = {("2025-05", 0): 10, ("2025-05", 1): 10, ("2025-05", 2): 5, ("2025-06", 0): 30, ("2025-06", 1): 10, ("2025-07", 0): 8}
    rows = []
    for (month, delay), n in arrived.items():
        given = datetime.fromisoformat(f"{month}-10")
        rows += [("AC", given.date(), given.replace(month=given.month + delay))] * n
    prepared = spark.createDataFrame([*rows, (None, date(2025, 6, 1), datetime(2025, 5, 30))], "sg_uf_paciente string, dt_vacina date, dt_entrada_rnds timestamp")
    found = {(r[0], r.mes_ano): (r.doses_registradas, round(r.doses_estimadas, 9)) for r in registry.final_dose_estimate(prepared).collect()}
    # One month on, 40 became 60; two months on, 20 became 25.
    assert found == {
        ("AC", "2025-05"): (25, 25.0), ("AC", "2025-06"): (40, 40 * 1.25), ("AC", "2025-07"): (8, 8 * 1.5 * 1.25), (None, "2025-06"): (1, 1.0),
    }


def test_changes_turn_the_old_delivery_into_the_new_one(spark, scratch):
    dice = random.Random(6)

    def delivery():
        kinds = [{"co_documento": f"d{dice.randrange(30)}", "ds_vacina": dice.choice([None, "a", "b"])} for _ in range(80)]
        return frame(spark, schemas.RAW_DOSES, [row | {"ano": "2025", "mes": "05", "uf": "AC"} for row in kinds])

    old, new, store = delivery(), delivery(), str(scratch / "store")
    store_delivery(old, store)
    changes = update_stored(new, store)
    assert same_rows(rows_of(stored_delivery(spark, store)), rows_of(new))
    before, after = Counter(rows_of(old)), Counter(rows_of(new))
    found = {tuple(r)[3:]: (r.copias_antes, r.copias_depois, r.situacao) for r in changes.collect()}
    had, has = ({row[0] for row in rows} for rows in (before, after))
    assert found == {
        row: (before[row], after[row], "incluido" if row[0] not in had else "removido" if row[0] not in has else "alterado")
        for row in before | after if before[row] != after[row]
    }
    # Nothing happens the second time, and applying the changes again makes no difference.
    assert update_stored(new, store).count() == 0
    assert len(list((scratch / "store" / "versions").iterdir())) == 2
    assert same_rows(rows_of(registry.apply_changes(new, changes)), rows_of(new))


def test_any_text_survives_an_update(spark, scratch):
    """Made-up rows with control characters, broken UTF-8 and identifiers that
    look like a UUID or its bytes."""
    uuid = "0a1b2c3d-0000-ffff-8e8e-0123456789ab"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "\x01", "abcdefghijklmnop", "é"]
    odd = [None, "", " ", "\x01", "\x02", "\x02n", "\x02b\x01", "\x02x41", "\x01\x01", "a\x00", "ção\n"]
    rows = [{"co_documento": i, "ds_vacina": a, "uf": b} for i in ids for a in odd for b in odd]
    given = frame(spark, schemas.RAW_DOSES, rows)
    broken = given.limit(3).withColumn("ds_vacina", F.unhex(F.lit("41FF01C3")).cast("string"))
    new, store = given.union(broken), str(scratch / "store")
    store_delivery(new.limit(0), store)

    def exact(df):
        return Counter(tuple(r) for r in df.select(*(F.hex(c) for c in ("co_documento", "ds_vacina", "uf"))).collect())

    changes = update_stored(new, store)
    assert exact(changes) == Counter(set(exact(new))) and {r.situacao for r in changes.collect()} == {"incluido"}
    assert exact(stored_delivery(spark, store)) == exact(new)
    assert update_stored(new, store).isEmpty()


def test_updates_shuffle_each_row_once(spark):
    given = frame(spark, schemas.RAW_DOSES, [{"co_documento": str(i)} for i in range(9)])
    changes = registry.delivery_changes(given, given.where("co_documento <> '3'"))
    for df in (changes, registry.apply_changes(given, changes)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # What is applied was compared before, which took the other shuffle.
        assert plan.count("Exchange ") == (1 if df is changes else 2) and "Join" not in plan


def test_reach_of_any_months_is_close_to_exact(spark, data_dir):
    folder = data_dir / "sf0.01"
    found = {tuple(r)[:3]: r.municipios_aprox for r in tables.reach_sketches(spark, str(folder)).collect()}
    con = duckdb.connect()
    con.register("doses", tables.prepared_doses(spark, str(folder)).select("regiao", "mes_ano", "co_municipio_paciente").distinct().toArrow())
    assert len(found) == 5 * 91
    for (region, first, last), estimate in found.items():
        exact = con.execute(
            "SELECT count(DISTINCT co_municipio_paciente) FROM doses WHERE regiao = ? AND mes_ano BETWEEN ? AND ?", [region, first, last]
        ).fetchone()[0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_of_many_places_stay_within_their_error(spark):
    rows = spark.range(60_000).selectExpr("'AC' AS sg_uf_paciente", "if(id % 2 = 0, '2025-05', '2025-06') AS mes_ano", "cast(id AS string) AS co_municipio_paciente")
    dim = spark.createDataFrame([("AC", "Norte"), ("SP", "Sudeste")], "sg_uf_paciente string, regiao string")
    found = {tuple(r)[:3]: r[3] for r in reach.reach_by_region(reach.summarise_reach(rows), dim, "2025-05-01", "2025-06-30").collect()}
    assert found["Norte", "2025-05", "2025-06"] == pytest.approx(60_000, rel=0.03)
    assert found["Sudeste", "2025-05", "2025-06"] == 0 and len(found) == 6


def distance(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, above = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(above[j] + 1, line[-1] + 1, above[j - 1] + (x != y)))
    return line[-1]


def test_all_alike_names_are_found(spark):
    dice = random.Random(8)
    pool = set()
    for _ in range(25):  # names that share most letters, each changed a few times
        name = "vacina " + "".join(dice.choice("abçé") for _ in range(dice.randrange(3, 9)))
        for _ in range(8):
            at = dice.randrange(len(name))
            name = dice.choice([name[:at] + name[at + 1 :], name[:at] + dice.choice("aé") + name[at:], name[:at] + "b" + name[at + 1 :]])
            pool.add(name)
    pool |= {"aaaaaaaaaa", "aaaaaaaaaaaa", "aaaaaaaaaaaaa"}
    found = {tuple(r) for r in names.alike_names(spark.createDataFrame([(n,) for n in pool], "name string")).collect()}
    long = sorted(n for n in pool if len(n) >= 10)
    expected = {(a, b) for a, b in itertools.combinations(long, 2) if distance(a, b) <= 2}
    assert found == expected and len(expected) > 50


def test_chains_of_links(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(40)]
    random.Random(2).shuffle(chain)
    found = names.linked_groups(spark.createDataFrame([*chain, ("y", "x")], "a string, b string")).collect()
    assert {tuple(r) for r in found} == {(f"n{i:03}", "n000") for i in range(41)} | {("x", "x"), ("y", "x")}


def test_interval_covers_the_resamples(spark):
    dice = np.random.default_rng(9)
    x = dice.integers(0, 100, 60)
    rows = [(int(a), int(a + b), 7) for a, b in zip(x, dice.integers(0, 120, 60))]
    schema = "total_doses bigint, internacoes bigint, obitos bigint"
    found = {r.desfecho: r for r in stats.correlation_interval(spark.createDataFrame(rows, schema)).collect()}
    again = {r.desfecho: r for r in stats.correlation_interval(spark.createDataFrame(rows[::-1], schema).repartition(3)).collect()}
    assert found["internacoes"][1:2] + found["internacoes"][3:] == again["internacoes"][1:2] + again["internacoes"][3:]
    assert tuple(found["obitos"]) == ("obitos", 60, None, None, None)
    drawn = dice.integers(0, 60, (20_000, 60))
    a, b = (np.array([row[i] for row in rows])[drawn] for i in (0, 1))
    a, b = a - a.mean(axis=1, keepdims=True), b - b.mean(axis=1, keepdims=True)
    r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    low, high = found["internacoes"].r_min, found["internacoes"].r_max
    assert 0.015 <= (r <= low).mean() and (r < low).mean() <= 0.035
    assert 0.015 <= (r >= high).mean() and (r > high).mean() <= 0.035
    empty = stats.correlation_interval(spark.createDataFrame([], schema)).collect()
    assert sorted(tuple(r) for r in empty) == [("internacoes", 0, None, None, None), ("obitos", 0, None, None, None)]
