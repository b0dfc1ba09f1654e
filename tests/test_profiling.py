"""Profiling and cleaning jobs against DuckDB statements and brute-force pandas versions."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows
from torquelens.plans import profiling as pr
from torquelens.sources.tables import load_table

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _pandas(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _to_num(x):
    if x is None:
        return None
    s = x.strip()
    return float(s) if NUM.match(s) else None


@pytest.mark.parametrize("name", ["car_specs_clean", "shape_impute_rounded_mean",
                                  "shape_correlation_matrix", "signal_describe",
                                  "signal_duplicate_rows", "signal_drop_duplicates",
                                  "signal_clip_outliers"])
def test_oracle(spark, sf_dir, name):
    job = getattr(pr, name + "_job")
    assert_same_rows(job(spark, sf_dir), getattr(pr, name.upper() + "_SQL"), sf_dir,
                     rel=1e-9, abs_tol=1e-9)


def test_odd_tables_duplicates(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(pr.signal_duplicate_rows_job(spark, odd), pr.SIGNAL_DUPLICATE_ROWS_SQL, odd)
    assert_same_rows(pr.car_specs_clean_job(spark, odd), pr.CAR_SPECS_CLEAN_SQL, odd)


def test_align_full_pairing(spark, sf_dir):
    out = {r.pos: r for r in pr.car_specs_align_job(spark, sf_dir).collect()}
    names = _pandas(sf_dir, "car_names")
    specs = _pandas(sf_dir, "car_specs")
    assert set(out) == set(names.pos) | set(specs.pos)
    for _, s in specs.iterrows():
        r = out[s.pos]
        assert r.hp == _to_num(s.hp) or (r.hp is None and _to_num(s.hp) is None)
        assert (r.mpg is None) == (s.mpg is None or (isinstance(s.mpg, float) and math.isnan(s.mpg)))


def test_invalid_cells_brute_force(spark, sf_dir):
    got = {(r.pos, r.column_name): r for r in pr.car_specs_invalid_cells_job(spark, sf_dir).collect()}
    specs = pq.read_table(os.path.join(sf_dir, "car_specs.parquet")).to_pylist()
    want = {}
    for s in specs:
        hp, pos = s["hp"], s["pos"]
        if hp is not None:
            bad = "".join(dict.fromkeys(ch for ch in hp
                                        if not (ch.isascii() and ch.isalnum()) and not ch.isspace()))
            if bad:
                want[(pos, "hp")] = (hp, bad, _to_num(hp) is not None)
        for c in ("mpg", "disp", "wt", "acc"):
            v = s[c]
            if v is not None and isinstance(v, float) and math.isnan(v):
                want[(pos, c)] = ("NaN", "", False)
    assert set(got) == set(want)
    for k, (value, bad, casts) in want.items():
        assert (got[k].value, got[k].bad_chars, got[k].casts_to_number) == (value, bad, casts)
    assert any(v[0].strip() == "?" and v[1] == "?" and not v[2] for v in want.values())


def _coerced(sf_dir):
    specs = _pandas(sf_dir, "car_specs")
    specs["hp"] = specs["hp"].map(_to_num).astype("float64")
    return specs


def test_five_numbers_and_box_stats(spark, sf_dir):
    specs = _coerced(sf_dir)
    five = {r.column_name: r for r in pr.car_specs_five_number_summary_job(spark, sf_dir).collect()}
    for c in pr.SPEC_COLUMNS:
        v = specs[c].dropna().astype(float).to_numpy()
        q = np.quantile(v, [0, 0.25, 0.5, 0.75, 1])
        r = five[c]
        assert np.allclose([r.min, r.q1, r.median, r.q3, r.max], q)
    box = {r.column_name: r for r in pr.car_specs_box_stats_job(spark, sf_dir).collect()}
    for c in pr.BOX_COLUMNS:
        v = specs[c].dropna().astype(float).to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = box[c]
        assert np.allclose([r.q1, r.median, r.q3], [q1, med, q3])
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.outliers == int(((v < lo) | (v > hi)).sum())


def _bins(v, lo, hi, bins=10):
    width = (hi - lo) / bins
    return np.minimum(np.floor((v - lo) / width) + 1, bins).astype(int)


def test_pair_density_brute_force(spark, sf_dir):
    specs = _coerced(sf_dir)
    got = {(r.origin, r.col_x, r.col_y, r.bin_x, r.bin_y): r.rows
           for r in pr.car_specs_pair_density_job(spark, sf_dir).collect()}
    want = {}
    cols = pr.BOX_COLUMNS
    binned = {c: specs[c].astype(float) for c in cols}
    edges = {c: (binned[c].min(), binned[c].max()) for c in cols}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            ok = binned[a].notna() & binned[b].notna()
            ba = _bins(binned[a][ok].to_numpy(), *edges[a])
            bb = _bins(binned[b][ok].to_numpy(), *edges[b])
            for o, x, y in zip(specs.origin[ok], ba, bb):
                want[(o, a, b, x, y)] = want.get((o, a, b, x, y), 0) + 1
    assert got == want


def test_missing_profile(spark, sf_dir):
    got = {r.column_name: (r.missing, r.missing_pct)
           for r in pr.shape_missing_profile_job(spark, sf_dir).collect()}
    shapes = _pandas(sf_dir, "vehicle_shapes")
    assert list(got) == list(shapes.columns)
    for c in shapes.columns:
        m = int(shapes[c].isna().sum())
        assert got[c] == (m, pytest.approx(100.0 * m / len(shapes)))


def test_histogram_brute_force(spark, sf_dir):
    rows = pr.signal_histogram_job(spark, sf_dir).collect()
    sig = _pandas(sf_dir, "signals")
    assert len(rows) == 10 * len(pr.SIGNAL_READINGS)
    for c in pr.SIGNAL_READINGS:
        v = sig[c].to_numpy(dtype=float)
        counts = np.bincount(_bins(v, v.min(), v.max()), minlength=11)[1:]
        mine = sorted((r.bin, r.rows, r.bin_start, r.bin_end) for r in rows if r.column_name == c)
        assert [m[1] for m in mine] == counts.tolist()
        assert mine[0][2] == v.min() and mine[-1][3] == v.max()


def test_density_brute_force(spark, tiny_dir):
    rows = pr.signal_density_curve_job(spark, tiny_dir).collect()
    sig = _pandas(tiny_dir, "signals")
    assert len(rows) == 100 * len(pr.SIGNAL_READINGS)
    for r in rows[::37]:
        v = sig[r.column_name].to_numpy(dtype=float)
        h = v.std(ddof=1) * len(v) ** -0.2
        x = v.min() + r.grid_index * (v.max() - v.min()) / 99
        d = np.mean(np.exp(-((x - v) / h) ** 2 / 2) / (h * math.sqrt(2 * math.pi)))
        assert r.x == pytest.approx(x) and r.density == pytest.approx(d, rel=1e-9)
