"""Tests for the corpus pipeline stages, chained and in isolation. All texts are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from portolan.llm.corpus import store
from portolan.llm.queries import PSEUDONYM_SECRET_CONF
from portolan.sources.scratch import new_scratch_path
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    write_table,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(100, 30)
ADDRESS = "someone.42@example.org"


@pytest.fixture(autouse=True)
def key(setting):
    setting(PSEUDONYM_SECRET_CONF, "a key made up for the test")


def test_each_stage_applies_its_transformation_and_preserves_other_data(
    spark, tmp_path
):
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(20)}
    texts |= {
        20: texts[3] + " So it is.",
        21: f"{generate_text(21, 90)} {QUESTION} {generate_text(22, 9000)}",
    }
    texts |= {22: f"{ADDRESS} {generate_text(23, 90)}", None: generate_text(24, 90)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 30))
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows.append(rows[5])
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "kept", "spans", "pii_kinds", "copies"
    )
    data_dir = write_table(tmp_path, "benchmark", "item_id text", [(1, QUESTION)])

    input_columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, data_dir))
        outputs[name] = collect_sorted_rows(docs_df, "doc_id", "text")

    assert [doc_id for doc_id, _ in outputs["quality_rules"]] == [
        None,
        *sorted([*range(23), 5]),
    ]
    assert outputs["near_dedup"] == [
        (doc_id, texts[doc_id]) for doc_id in (None, *range(20), 21, 22)
    ]
    decontaminated_text = texts[21].replace(QUESTION[:-1], "")
    assert dict(outputs["decontamination"]) == dict(outputs["near_dedup"]) | {
        21: decontaminated_text
    }
    assert outputs["pii"][:-1] == outputs["decontamination"][:-1]
    assert (
        ADDRESS not in outputs["pii"][-1][1] and "@example.org" in outputs["pii"][-1][1]
    )
    assert (
        set(outputs["mixing"]) < set(outputs["pii"])
        and len(set(outputs["mixing"])) < docs_df.count()
    )
    assert docs_df.filter(
        "n_chars != length(text) OR kept != 'mine' OR copies != 'mine'"
    ).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, stage):
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    valid_rows = [
        (doc_id, generate_text(size, size), "en", None, 0)
        for doc_id, size in {None: 90, 8: 20_000}.items()
    ]
    rows = [*edge_case_rows, *valid_rows, valid_rows[1], edge_case_rows[0]]
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "kept", "spans", "pii_kinds", "copies"
    )
    data_dir = write_table(
        tmp_path, "benchmark", "item_id text", [(1, QUESTION), (None, None)]
    )
    expected = {
        "quality_rules": [*valid_rows, valid_rows[1]],
        "near_dedup": edge_case_rows + valid_rows,
        "mixing": edge_case_rows[3:] + valid_rows,
    }.get(name, rows)
    result_df = stage(spark, docs_df, data_dir).drop("copy_no")
    assert result_df.columns == docs_df.columns
    unchanged_columns = "doc_id", "text", "lang", "source"
    assert collect_sorted_rows(result_df, *unchanged_columns) == collect_sorted_rows(
        table(spark, DOCS_SCHEMA, expected), *unchanged_columns
    )


def test_cli_exits_without_pseudonym_secret(setting, capsys):
    setting(PSEUDONYM_SECRET_CONF, "")
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["data", "output"])
    assert PSEUDONYM_SECRET_CONF in capsys.readouterr().err


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    write_table(tmp_path, "benchmark", "item_id text", [])
    data_dir = write_table(tmp_path, "documents", "doc_id text lang source n_chars", [])
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
