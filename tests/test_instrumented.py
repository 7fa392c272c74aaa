"""Test the instrumental-variable model against a dense NumPy reference."""

from itertools import groupby

import numpy as np
import pytest

from kitchenscope.errors import ModelError
from kitchenscope.models.instrumented import InstrumentedModel, fit_instrumented
from kitchenscope.queries.panels import instrumented_panel_fit
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import assert_same_rows, at, run_sql


def test_instrumented_panel_fit_matches_numpy_reference(spark, any_data):
    history = run_sql("scored_history", any_data)
    history.sort(key=lambda row: (row["camis"], row["inspection_number"]))
    triples = []
    for entity, (_, inspections) in enumerate(
        groupby(history, lambda row: row["camis"])
    ):
        inspections = list(inspections)
        for first, second, third in zip(inspections, inspections[1:], inspections[2:]):
            if first["inspection_date"] != at("1900-01-01"):
                indexes = [row["hygiene_index"] for row in (first, second, third)]
                gaps = second["days_since_prev"], third["days_since_prev"]
                triples.append((entity, *indexes, *gaps))
    entity, h1, h2, h3, g2, g3 = np.array(triples).T
    n, const = len(triples), np.ones(len(triples))
    y = h3 - h2
    x = np.column_stack([const, h2 - h1, g3 - g2])
    z = np.column_stack([const, h1, g2])
    bread = np.linalg.inv(z.T @ x)
    estimates = bread @ z.T @ y
    scores = np.array(
        [(y - x @ estimates)[entity == e] @ z[entity == e] for e in set(entity)]
    )
    std_errors = np.sqrt(np.diag(n / (n - 3) * bread @ scores.T @ scores @ bread.T))
    first_stage_r2 = 1 - np.linalg.lstsq(z, x[:, 1:])[1] / (n * x[:, 1:].var(axis=0))
    terms = ["const", "prev_hygiene_index", "days_since_prev"]
    actual = instrumented_panel_fit(spark, any_data)
    rows = zip(
        terms,
        estimates,
        std_errors,
        [None, *first_stage_r2],
        [n] * 3,
        [len(scores)] * 3,
    )
    assert_same_rows(actual, [dict(zip(actual.columns, row)) for row in rows], 1e-7)


@pytest.mark.parametrize(
    ("instrument", "message"),
    [
        ([], "too few"),
        ([1, 2], "too few"),
        ([3] * 4, "singular"),
        ([1, -1, -1, 1], "singular"),
    ],
)
def test_rejects_insufficient_data_or_singular_model(spark, instrument, message):
    rows = [(str(n % 2), n * n, n, z) for n, z in enumerate(instrument)]
    df = create_small_dataframe(spark, rows, "camis string, y int, x int, z int")
    with pytest.raises(ModelError, match=message):
        fit_instrumented(df, InstrumentedModel("y", ["x"], ["z"]))
