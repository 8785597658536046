"""Adjusted means against an exact least-squares solution of every group."""

import random

import numpy as np
import pytest

from lyceum.operators.difficulty import assessment_difficulty
from lyceum.operators.grades import clean_grades
from lyceum.sources.school import SCHEMAS, SchoolSources


def exact(marks):
    """{grid: adjusted mean} by a dense solver, one group at a time."""
    group = {g: g for _, g, _ in marks}
    first = {}
    for pupil, grid, _ in marks:
        a, b = group[grid], group[first.setdefault(pupil, grid)]
        group = {g: b if c == a else c for g, c in group.items()}
    out = {}
    for name in set(group.values()):
        rows = [m for m in marks if group[m[1]] == name]
        pupils, grids = sorted({m[0] for m in rows}), sorted({m[1] for m in rows})
        left = np.zeros((len(rows), len(pupils) + len(grids)))
        for i, (pupil, grid, _) in enumerate(rows):
            left[i, pupils.index(pupil)] = left[i, len(pupils) + grids.index(grid)] = 1
        found = np.linalg.lstsq(left, np.array([m[2] for m in rows]), rcond=None)[0]
        ability = (left[:, :len(pupils)] @ found[:len(pupils)]).mean()
        out |= {g: found[len(pupils) + i] + ability for i, g in enumerate(grids)}
    return out


def check(lines):
    marks = [(r["student"], r["content_evaluation_grid"], float(r["grade"])) for r in clean_grades(lines).collect()
             if r["student"] is not None and r["content_evaluation_grid"] is not None]
    got = {r["grid"]: r for r in assessment_difficulty(lines).collect()}
    expected = exact(marks)
    assert got.keys() == expected.keys()
    for grid, row in got.items():
        own = [m for _, g, m in marks if g == grid]
        assert row["marks"] == len(own) and row["raw_mean"] == pytest.approx(sum(own) / len(own))
        assert row["adjusted_mean"] == pytest.approx(expected[grid], abs=1e-5)


def test_separate_groups_chains_and_odd_rows(spark):
    # Made up: a dense group, a long chain of pupils who share one assessment each, a lone mark, and unusable rows.
    rng = random.Random(3)
    pairs = [(f"a{rng.randrange(9)}", f"A{rng.randrange(7)}") for _ in range(60)]
    pairs += [(f"b{i}", f"B{i + j}") for i in range(12) for j in (0, 1)] + [("c", "C")]
    rows = [(str(i), grid, pupil, str(rng.randrange(21)), None) for i, (pupil, grid) in enumerate(pairs)]
    rows += [("x", None, "a1", "12", None), ("y", "A1", None, "12", None), ("z", "D", "a1", "absent", None)]
    check(spark.createDataFrame(rows, SCHEMAS["grid_lines"]))
    assert assessment_difficulty(spark.createDataFrame([], SCHEMAS["grid_lines"])).count() == 0


def test_whole_table(spark, data_dir):
    check(SchoolSources(spark, f"{data_dir}/sf0.01").grid_lines)


def test_steps_carry_no_texts(spark, monkeypatch):
    # Marks made up for the test.
    rows = [(f"M{i}", f"G{i % 3}", f"P{i % 5}", str(i % 20), None) for i in range(40)]
    lines = spark.createDataFrame(rows, SCHEMAS["grid_lines"])
    kept, checkpoint = [], type(lines).checkpoint
    monkeypatch.setattr(type(lines), "checkpoint", lambda df, *args: kept.append(df) or checkpoint(df, *args))
    assert assessment_difficulty(lines).count() == 3
    assert "string" not in dict(kept[-1].dtypes).values()
