"""Tests for validating and decoding landed documents."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.decoders.cubes import CUBES, explode_cube_cells, first_code, slice_cubes
from statloom.decoders.documents import parse_documents
from statloom.functions import charset
from statloom.functions.labels import ANY_CODE
from statloom.plans import landed, loads
from tests import plain_decoders as plain
from tests.odd_documents import CASES, DOCUMENTS, make_sdmx
from tests.support import (
    assert_rows,
    at,
    make_cube,
    make_document,
    local_table,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def decoded(rough_dir):
    return plain.decode(read_rows(rough_dir, "landed_documents"))


def parse_cube_documents(spark, documents):
    rows = [(doc["doc_id"], doc["kind"], doc["body"]) for doc in documents]
    return parse_documents(
        local_table(spark, "doc_id long, kind string, body string", rows), CUBES
    )


def format_coordinates(codes):
    return "|".join(f"{name}={code}" for name, code in codes.items())


def test_validation_classifies_edge_cases_and_quarantines_invalid_documents(
    spark, tables, warehouse
):
    data_dir = tables(landed_documents=DOCUMENTS)
    report_df = landed.validate_documents(spark, data_dir, warehouse.root.path)
    actual = {name: (status, n) for _, name, _, status, n in collect_rows(report_df)}
    assert actual == {name: case[2:] for name, case in CASES.items()}
    assert_rows(
        warehouse.read(landed.QUARANTINE_TABLE).select("doc_id", "status", "body"),
        [
            (doc["doc_id"], status, doc["body"])
            for doc, (_, _, status, _) in zip(DOCUMENTS, CASES.values(), strict=True)
            if status != "sound"
        ],
    )


def test_validation_matches_reference(spark, rough_dir, decoded):
    def build_expected_row(doc):
        n_values = len(doc["content"]) if "content" in doc else None
        return doc["doc_id"], doc["dataset"], doc["kind"], doc["status"], n_values

    assert_rows(
        landed.validate_documents(spark, rough_dir), map(build_expected_row, decoded)
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(landed.decode_sparse_cubes, "sparse"), (landed.decode_dense_cubes, "dense")],
)
def test_cube_decoding_matches_reference(spark, rough_dir, decoded, job, kind):
    expected = [
        (doc["doc_id"], offset, doc["dataset"], format_coordinates(codes), value)
        for doc in plain.filter_valid_documents(decoded, [kind])
        for offset, codes, value in doc["content"].cells
    ]
    assert sorted(collect_rows(job(spark, rough_dir))) == sorted(expected)


def test_sdmx_decoding_matches_reference(spark, rough_dir, decoded):
    expected = [
        (doc["doc_id"], key, position, ".".join(codes), period, value)
        for doc in plain.filter_valid_documents(decoded, ["sdmx"])
        for key, position, codes, period, value in doc["content"]
    ]
    assert_rows(landed.decode_sdmx_series(spark, rough_dir), expected)


def test_daily_array_decoding_matches_reference(spark, rough_dir, decoded):
    expected = [
        (doc["doc_id"], variable, position, doc["subject"], day, readings[position])
        for doc in plain.filter_valid_documents(decoded, ["daily"])
        for variable, readings in doc["content"].readings.items()
        for position, day in enumerate(doc["content"].days)
    ]
    assert_rows(landed.decode_daily_arrays(spark, rough_dir), expected)


def test_table_selection_matches_reference(spark, rough_dir, decoded):
    assert_rows(
        landed.resolve_table_selection(spark, rough_dir),
        plain.resolve_selections(decoded),
    )


def test_table_selection_uses_latest_valid_listing_and_last_duplicate_variable(
    spark, tables
):
    def make_listing(doc_id, run_id, *table_ids):
        return make_document(
            doc_id,
            "listing",
            [{"id": table_id} for table_id in table_ids],
            "vkm",
            run_id=run_id,
        )

    def make_metadata(doc_id, run_id, table_id, *variables):
        body = {
            "variables": [
                {"code": code, "values": values} for code, *values in variables
            ]
        }
        return make_document(
            doc_id, "metadata", body, "vkm", run_id=run_id, subject=table_id
        )

    documents = [
        make_listing(1, 1, "old"),
        make_listing(2, 1, "a", "b"),
        make_document(3, "listing", "[", "vkm", run_id=1),
        make_metadata(4, 1, "a", ("Muuttuja", "superseded")),
        make_metadata(
            5,
            1,
            "a",
            ("Toimiala", "G45", "G47"),
            ("Tiedot", "x"),
            ("Tiedot", "y", "G47"),
        ),
        make_listing(6, 2, "a"),
        make_listing(7, 2),
        make_metadata(8, 2, "a", ("Toimiala", "G45")),
    ]
    selection_df = landed.resolve_table_selection(
        spark, tables(landed_documents=documents)
    )
    assert_rows(selection_df, [(1, "Toimiala", "a", "G47"), (1, "Tiedot", "a", "y")])


def test_last_good_responses_match_reference(spark, rough_dir, decoded, warehouse):
    request_states = {}
    for doc in sorted(decoded, key=lambda doc: (doc["fetched_at"], doc["doc_id"])):
        request_key = doc["dataset"], doc["kind"], doc["subject"]
        doc_id, fetched_at, n_documents, n_failed = request_states.get(
            request_key, (None, None, 0, 0)
        )
        if doc.get("content"):
            request_states[request_key] = (
                doc["doc_id"],
                doc["fetched_at"],
                n_documents + 1,
                0,
            )
        else:
            request_states[request_key] = (
                doc_id,
                fetched_at,
                n_documents + 1,
                n_failed + 1,
            )

    report_df = landed.last_good_responses(spark, rough_dir, warehouse.root.path)
    assert_rows(
        report_df,
        [(*request_key, *state) for request_key, state in request_states.items()],
    )
    last_good_ids = {state[0] for state in request_states.values()}
    assert_rows(
        warehouse.read(landed.LAST_GOOD_TABLE).select("doc_id", "body"),
        [
            (doc["doc_id"], doc["body"])
            for doc in decoded
            if doc["doc_id"] in last_good_ids
        ],
    )


def test_last_good_response_is_retained_after_many_retries(spark, tables, as_if_large):
    valid_doc = make_document(50, "listing", [{"id": "a"}], fetched_at=at("2025-01-10"))
    empty_docs = [
        make_document(n, "listing", [], fetched_at=at(f"2025-01-{n:02d}"))
        for n in range(1, 31)
    ]
    report_df = landed.last_good_responses(
        spark, tables(landed_documents=[valid_doc, *empty_docs])
    )
    assert_rows(report_df, [("any", "listing", None, 50, at("2025-01-10"), 31, 20)])


def test_slice_cubes_filters_codes_and_requires_all_filter_dimensions(spark):
    dimensions = {"indic": ["b", "a"], "geo": ["SE", "DE", "NO"], "time": ["2020"]}
    documents = [
        make_document(1, "dense", make_cube(dimensions, [1, 2, 3, 4, 5, 6])),
        make_document(2, "dense", make_cube({"geo": ["SE"], "time": ["2020"]}, [7])),
    ]
    filters = {"indic": first_code("indic"), "geo": ["SE", "NO"], "time": ANY_CODE}
    cells_df = slice_cubes(parse_cube_documents(spark, documents), filters)
    expected = [("b", "SE", "2020", 1.0), ("b", "NO", "2020", 3.0)]
    assert_rows(cells_df.select(*filters, "cell_value"), expected)


def test_decodes_cube_whose_cell_count_overflows_long(spark):
    dimensions = {name: [str(code) for code in range(1000)] for name in "abcdefgh"}
    document = make_document(
        1, "sparse", make_cube(dimensions, {"9000000000000001002": 1})
    )
    cells_df = explode_cube_cells(parse_cube_documents(spark, [document])).select(
        "coordinates"
    )
    assert collect_rows(cells_df) == [("a=0|b=9|c=0|d=0|e=0|f=0|g=1|h=2",)]


@pytest.mark.parametrize("is_shielded", ["false", "true"])
def test_text_is_preserved_with_and_without_escaping(spark, monkeypatch, is_shielded):
    monkeypatch.setattr(
        charset, "GARBLES_TEXT", f"{is_shielded} OR {charset.GARBLES_TEXT}"
    )
    codes = ["å", "😀", "5 % + %25 %u00e5", "\\u00e5", "\\å", '"\n']
    body = make_cube({"Å": codes, "Ö": ["ö"]}, [1e-7] * len(codes))
    texts = [
        json.dumps(body, ensure_ascii=False),
        json.dumps(body).replace("%", "\\u0025"),
    ]
    cubes_df = parse_cube_documents(
        spark, [make_document(1, "dense", text) for text in texts]
    )
    expected = [(f"Å={code}|Ö=ö", 1e-7) for code in codes]
    assert_rows(
        explode_cube_cells(cubes_df).select("coordinates", "cell_value"), expected * 2
    )


def test_ascii_text_skips_escaping_and_preserves_percent_signs(spark, monkeypatch):
    monkeypatch.setattr(charset, "GARBLES_TEXT", "true")
    codes = ["5 % + %25", "%u00e5", "%C3%A5", "a\\b"]
    body = json.dumps(make_cube({"unit": codes}, [1] * len(codes)))
    input_df = local_table(spark, "body string", [(body,)])
    assert collect_rows(input_df.select(charset.escape_non_ascii("body"))) == [(body,)]
    cells_df = explode_cube_cells(
        parse_cube_documents(spark, [make_document(1, "dense", body)])
    )
    assert_rows(cells_df.select("coordinates"), [(f"unit={code}",) for code in codes])


def test_multi_megabyte_documents_are_decoded_without_truncation(spark, tables):
    codes = [str(n) for n in range(150_000)]
    values = list(range(len(codes)))
    dimensions = {"indic": ["BS-CSMCI"], "s_adj": ["SA"], "geo": ["SE"], "time": codes}
    data_dir = tables(
        landed_documents=[
            make_document(
                1, "sparse", make_cube(dimensions, dict(enumerate(values))), "ei_bsco_m"
            ),
            make_document(2, "daily", {"daily": {"time": codes, "x": values}}),
            make_document(
                3, "sdmx", make_sdmx({"0:0": {code: [1] for code in codes}}, codes)
            ),
        ]
    )
    decoders = (
        landed.decode_sparse_cubes,
        landed.decode_daily_arrays,
        landed.decode_sdmx_series,
    )
    for job in (*decoders, loads.load_consumer_confidence):
        assert job(spark, data_dir).toArrow().num_rows == len(codes)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    dimensions=st.dictionaries(
        st.text(), st.lists(st.text(), min_size=1, max_size=3, unique=True), max_size=4
    ),
    values=st.lists(
        st.none() | st.floats(allow_nan=False, allow_infinity=False), min_size=20
    ),
)
def test_dense_and_sparse_cubes_round_trip_values_exactly(spark, dimensions, values):
    dense = make_document(1, "dense", make_cube(dimensions, values))
    sparse = make_document(2, "sparse", make_cube(dimensions, dict(enumerate(values))))
    (reference,) = plain.decode([dense])
    expected = [
        (offset, value, format_coordinates(codes))
        for offset, codes, value in reference["content"].cells
    ]
    cells_df = explode_cube_cells(parse_cube_documents(spark, [dense, sparse])).drop(
        "doc_id", "kind"
    )
    assert sorted(collect_rows(cells_df)) == sorted(expected * 2)


def test_body_exceeding_parser_limits_is_flagged_too_large(spark, tables, caplog):
    bodies = [
        {"daily": {"time": []}, "note": "x" * size} for size in (1_000, 21_000_000)
    ]
    documents = [make_document(n, "daily", body) for n, body in enumerate(bodies)]
    data_dir = tables(landed_documents=documents)
    status_df = landed.validate_documents(spark, data_dir).select("doc_id", "status")
    assert_rows(status_df, [(0, "sound"), (1, "too_large")])
    assert "1 documents are too large" in caplog.text
