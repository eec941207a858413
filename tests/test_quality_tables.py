"""Tests for parsing completeness and assembly reports and loading them into tables."""

import pytest

from strainlens import schemas
from strainlens.jobs import quality_tables as job
from strainlens.operators.quality import assembly, completeness
from strainlens.sources.stored import StoredTable
from tests.support import at, create_df, collect_by_key, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic reports that are deliberately malformed.
INVALID_REPORTS = [
    None,
    "",
    "null",
    '{"results": {}',
    '{"results": {}}}',
    '{"results": {}} x',
    '{"results": {}},{"results": {}}',
    '{"results": {}}]',
    '[{"results": {}}]',
    "{'results': {}}",
    '{"results": {"a": 1,}}',
    '{"results": {"a": NaN}}',
    '{"results": {"a": 01}}',
    '{"results": {"a": "line\nfeed"}}',
    '{"other": [1 2], "results": {}}',
    '{"other": "\\x", "results": {}}',
    '{"results": null}',
    '{"results": "{}"}',
    '{"results": {}, "results": 1}',
    '{"results": {}, "results": "{}"}',
    '{"Results": {}}',
    '{"outer": {"results": {}}}',
]

# Maps the JSON fields of the "results" object to the expected (percentage, count).
JSON_FIELD_CASES = {
    "": (None, None),
    '"Complete percentage": 97.5, "Complete BUSCOs": 117, "id": "other"': (97.5, 117),
    '"Complete percentage": "-1.5e1", "Complete BUSCOs": "-3"': (-15.0, -3),
    '"Complete percentage": 1E2, "Complete BUSCOs": 1e2': (100.0, None),
    '"Complete percentage": " 1", "Complete BUSCOs": 117.0': (None, None),
    '"Complete percentage": "NaN", "Complete BUSCOs": 9223372036854775808': (
        None,
        None,
    ),
    '"Complete percentage": [1], "Complete BUSCOs": 9223372036854775807': (
        None,
        2**63 - 1,
    ),
    '"Complete percentage": 1, "Complete percentage": 2, "Complete BUSCOs": 1, "Complete BUSCOs": null': (
        2.0,
        None,
    ),
    '"inner": {"Complete percentage": 1}, "complete buscos": 1': (None, None),
}


def reports(kind, contents):
    return create_df(
        schemas.QUALITY_REPORTS,
        [(n, f"R_{n}", kind, at(), content) for n, content in enumerate(contents)],
    )


def test_only_strict_json_with_a_results_object_is_valid():
    valid_edge_cases = [
        ' {"results": 1, "results": {}, "broken": 2}\r\n',
        '{"parts": [], "results": {"results": 1}}',
    ]
    valid_df = reports(completeness.KIND, INVALID_REPORTS + valid_edge_cases).filter(
        completeness.IS_VALID
    )
    assert [row.content for row in valid_df.collect()] == valid_edge_cases


def test_fields_are_parsed_as_json_numbers():
    contents = [
        f'{{"results": "earlier", "results": {{{fields}}}}}'
        for fields in JSON_FIELD_CASES
    ]
    parsed_df = completeness.first_reports(reports(completeness.KIND, contents))
    assert collect_sorted_tuples(
        parsed_df, "sample_id", "complete_pct", "complete_count"
    ) == [(f"R_{n}", *metrics) for n, metrics in enumerate(JSON_FIELD_CASES.values())]


def test_completeness_is_stored_once_from_the_earliest_valid_report(spark, tmp_path):
    def load(*entries):
        template = '{{"results": {{"Complete percentage": {}}}}}'
        rows = [
            (report_id, sample_id, completeness.KIND, at(day), template.format(pct))
            for report_id, sample_id, day, pct in entries
        ]
        stored_df = job.load_completeness(
            create_df(schemas.QUALITY_REPORTS, rows),
            f"{tmp_path}/table",
            f"{tmp_path}/bad",
        )
        return collect_sorted_tuples(stored_df, "sample_id", "complete_pct")

    first_batch = [
        (1, "R_1", 1, "?"),
        (1, "R_1", 1, "?"),
        (3, "R_1", 2, 30),
        (2, "R_1", 2, 20),
        (0, "R_1", 3, 10),
    ]
    assert load(*first_batch) == [("R_1", 20.0)]
    assert load(*first_batch, (4, "R_1", 0, 40), (5, "R_2", 0, 50)) == [
        ("R_1", 20.0),
        ("R_2", 50.0),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/bad").read(), "report_id"
    ) == [(1,)]


def test_assembly_reports_are_parsed_using_their_own_headers(spark, tmp_path):
    contents = [
        "N50\t# contigs\tN50\r\n\r\n7\t-\t8\r\n9\t9\t9\r\n",
        "# contigs\tGC (%)\tN50\n3\t\n",
        "N50\n",
    ]
    species_df = create_df(
        "sample_id string, species string", [("R_0", "Aa_bb"), ("R_9", "Aa_cc")]
    )
    for _ in range(2):
        stored_df = job.update_assembly_qc(
            reports(assembly.PAIRED, contents), species_df, str(tmp_path)
        )
        assert collect_sorted_tuples(
            stored_df, "sample_id", "species", "n50", "n_contigs", "gc_pct"
        ) == [
            ("R_0", "Aa_bb", "7", "-", None),
            ("R_1", None, None, "3", None),
        ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/quarantine").read(), "sample_id"
    ) == [("R_2",)]
    sheet_df = StoredTable(
        spark,
        f"{tmp_path}/assembly_sheet",
        file_format="csv",
        options={"header": "true"},
    ).read()
    assert (
        sheet_df.columns == ["id", "Species", *assembly.HEADERS.values()]
        and len(sheet_df.columns) == 42
    )
    assert collect_by_key(sheet_df, "id")["R_0"]["N50"] == "7"
