"""Synthetic edge-case responses, each with its expected status and value count."""

from tests.support import make_cube, make_document

_AXES = {"geo": ["DK", "SE"], "time": ["2019", "2020", "2021"]}
_DENSE_VALUES = [1, 2.5, None, 0, -4e2, 6]


def _make_dense_cube(**overrides):
    return {**make_cube(_AXES, _DENSE_VALUES), **overrides}


def _make_cube_with_geo(category, size=2):
    dimensions = {**_make_dense_cube()["dimension"], "geo": {"category": category}}
    return _make_dense_cube(dimension=dimensions, size=[size, 3])


def _make_wrapped_cube():
    cube = _make_dense_cube()
    cube["dimension"] |= {"id": cube.pop("id"), "size": cube.pop("size")}
    return {"dataset": cube}


def make_sdmx(series, periods=("2014-02", "2014-01")):
    def make_dimension(*ids):
        return {"values": [{"id": value_id} for value_id in ids]}

    dimensions = {
        "series": [make_dimension("NOR", "SWE"), make_dimension("CSCICP03")],
        "observation": [make_dimension(*periods)],
    }
    data_set = {
        "series": {
            key: {"observations": observations} for key, observations in series.items()
        }
    }
    return {
        "data": {
            "structures": [{"dimensions": dimensions}],
            "dataSets": [data_set, {"x": 1}],
        }
    }


CASES = {
    "no body": ("dense", None, "empty", None),
    "white space": ("sparse", " \t\r\n", "empty", None),
    "form feed": ("sparse", "\f", "malformed", None),
    "html": ("daily", "<html>503</html>", "malformed", None),
    "cut off": ("listing", '[{"id": "a"', "malformed", None),
    "open list": ("listing", '[{"id": "a"}', "malformed", None),
    "text after the value": ("listing", "[] x", "malformed", None),
    "bracket after the value": ("listing", "[]]", "malformed", None),
    "two values": ("listing", "[],[]", "malformed", None),
    "single quotes": ("listing", "[{'id': 'a'}]", "malformed", None),
    "NaN literal": (
        "daily",
        '{"daily": {"time": ["a"], "x": [NaN]}}',
        "malformed",
        None,
    ),
    "null literal": ("dense", "null", "wrong_shape", None),
    "number": ("sdmx", "7", "wrong_shape", None),
    "error object": ("sparse", {"error": True}, "wrong_shape", None),
    "unknown kind": ("csv", [], "wrong_shape", None),
    "repeated key": ("listing", '[{"id": 1, "id": "a"}]\n', "sound", 1),
    "dense": ("dense", _make_dense_cube(), "sound", 5),
    "wrapped": ("dense", _make_wrapped_cube(), "sound", 5),
    "dataset as a name": ("dense", _make_dense_cube(dataset="x"), "sound", 5),
    "short list": ("dense", _make_dense_cube(value=[1, None]), "sound", 1),
    "long list": ("dense", _make_dense_cube(value=[*_DENSE_VALUES, 7, 8]), "sound", 5),
    "no values": ("dense", _make_dense_cube(value=[]), "sound", 0),
    "no dimensions": ("dense", make_cube({}, [3]), "sound", 1),
    "empty dimension": (
        "dense",
        make_cube({"geo": ["SE"], "time": []}, [1]),
        "sound",
        0,
    ),
    "text value": ("dense", _make_dense_cube(value=["1"]), "wrong_shape", None),
    "boolean value": ("dense", _make_dense_cube(value=[1, True]), "wrong_shape", None),
    "map in a dense cube": (
        "dense",
        _make_dense_cube(value={"0": 1}),
        "wrong_shape",
        None,
    ),
    "wrong size": ("dense", _make_dense_cube(size=[2, 4]), "wrong_shape", None),
    "too few sizes": ("dense", _make_dense_cube(size=[2]), "wrong_shape", None),
    "null size": ("dense", _make_dense_cube(size=[2, None]), "wrong_shape", None),
    "unknown dimension": (
        "dense",
        _make_dense_cube(id=["geo", "x"], size=[2, None]),
        "wrong_shape",
        None,
    ),
    "shuffled index": (
        "dense",
        _make_cube_with_geo({"index": {"DK": 1, "SÖ|=": 0}}),
        "sound",
        5,
    ),
    "index list": ("dense", _make_cube_with_geo({"index": ["SE", "DK"]}), "sound", 5),
    "sole label": (
        "dense",
        _make_cube_with_geo({"label": {"SE": "Sweden"}}, 1),
        "sound",
        2,
    ),
    "two labels": (
        "dense",
        _make_cube_with_geo({"label": {"SE": "", "DK": ""}}),
        "wrong_shape",
        None,
    ),
    "shared position": (
        "dense",
        _make_cube_with_geo({"index": {"DK": 0, "SE": 0}}),
        "wrong_shape",
        None,
    ),
    "skipped position": (
        "dense",
        _make_cube_with_geo({"index": {"DK": 0, "SE": 2}}),
        "wrong_shape",
        None,
    ),
    "text position": (
        "dense",
        _make_cube_with_geo({"index": {"DK": 0, "SE": "1"}}),
        "wrong_shape",
        None,
    ),
    "number as a code": (
        "dense",
        _make_cube_with_geo({"index": [1, 2]}),
        "wrong_shape",
        None,
    ),
    "sparse": (
        "sparse",
        _make_dense_cube(value={"5": 0, "1": None, "0": 8.25, "6": 1}),
        "sound",
        2,
    ),
    "huge offset": (
        "sparse",
        _make_dense_cube(value={"9" * 30: 1, "2": 1}),
        "sound",
        1,
    ),
    "no cells": ("sparse", _make_dense_cube(value={}), "sound", 0),
    "list in a sparse cube": ("sparse", _make_dense_cube(), "wrong_shape", None),
    "negative offset": (
        "sparse",
        _make_dense_cube(value={"-1": 1}),
        "wrong_shape",
        None,
    ),
    "empty offset": (
        "sparse",
        _make_dense_cube(value={"": 1, "1": 1}),
        "wrong_shape",
        None,
    ),
    "text cell": ("sparse", _make_dense_cube(value={"0": "1"}), "wrong_shape", None),
    "sdmx": (
        "sdmx",
        make_sdmx({"0:0": {"0": [None], "1": [1.5, "x"]}, "1:0": {"0": [9]}}),
        "sound",
        2,
    ),
    "no series": ("sdmx", make_sdmx({}), "sound", 0),
    "no observations": ("sdmx", make_sdmx({"0:0": {}}), "sound", 0),
    "stray series": (
        "sdmx",
        make_sdmx({"0:0": {"0": [1]}, "2:0": {}}),
        "wrong_shape",
        None,
    ),
    "short key": ("sdmx", make_sdmx({"0": {"0": [1]}}), "wrong_shape", None),
    "long key": ("sdmx", make_sdmx({"0:0:0": {"0": [1]}}), "wrong_shape", None),
    "stray null observation": (
        "sdmx",
        make_sdmx({"0:0": {"2": [None]}}),
        "wrong_shape",
        None,
    ),
    "signed position": ("sdmx", make_sdmx({"0:0": {"+1": [1]}}), "wrong_shape", None),
    "empty observation": ("sdmx", make_sdmx({"0:0": {"0": []}}), "wrong_shape", None),
    "bare observation": ("sdmx", make_sdmx({"0:0": {"0": 1}}), "wrong_shape", None),
    "text observation": ("sdmx", make_sdmx({"0:0": {"0": ["1"]}}), "wrong_shape", None),
    "daily": ("daily", {"daily": {"time": ["x", "y"], "a.b": [None, 2]}}, "sound", 2),
    "only days": ("daily", {"daily": {"time": ["x"]}}, "sound", 1),
    "no days": ("daily", {"daily": {"time": [], "a": []}}, "sound", 0),
    "no time": ("daily", {"daily": {}}, "wrong_shape", None),
    "null day": ("daily", {"daily": {"time": [None]}}, "wrong_shape", None),
    "uneven lists": (
        "daily",
        {"daily": {"time": ["x"], "a": [1, 2]}},
        "wrong_shape",
        None,
    ),
    "null list": ("daily", {"daily": {"time": ["x"], "a": None}}, "wrong_shape", None),
    "text reading": (
        "daily",
        {"daily": {"time": ["x"], "a": ["1"]}},
        "wrong_shape",
        None,
    ),
    "empty listing": ("listing", [], "sound", 0),
    "number as an id": ("listing", [{"id": "a"}, {"id": 1}], "wrong_shape", None),
    "no id": ("listing", [{"id": "a"}, {}], "wrong_shape", None),
    "text in a listing": ("listing", ["a"], "wrong_shape", None),
    "metadata": (
        "metadata",
        {"variables": [{"code": "a", "values": ["1"]}]},
        "sound",
        1,
    ),
    "no variables": ("metadata", {"variables": []}, "sound", 0),
    "no offer": (
        "metadata",
        {"variables": [{"code": "a", "values": []}]},
        "wrong_shape",
        None,
    ),
    "no code": ("metadata", {"variables": [{"values": ["1"]}]}, "wrong_shape", None),
}

DOCUMENTS = [
    make_document(doc_id, kind, body, dataset=name, subject=None)
    for doc_id, (name, (kind, body, _, _)) in enumerate(CASES.items())
]
