"""Pure-Python reference implementations of the decoders and feeds, used to verify the Spark jobs."""

import itertools
import json
import math
import re
from dataclasses import dataclass
from datetime import date, timedelta

from statloom.codes import COUNTRIES, WEATHER_MEASURES

_SHAPE_ERRORS = (
    AssertionError,
    AttributeError,
    IndexError,
    KeyError,
    TypeError,
    ValueError,
)


@dataclass
class Cube:
    axes: dict[str, list[str]]
    cells: list[tuple[int, dict[str, str], float]]
    is_short: bool

    def __len__(self):
        return len(self.cells)


@dataclass
class Daily:
    days: list[str]
    readings: dict[str, list]

    def __len__(self):
        return len(self.days)


def decode(documents: list[dict]) -> list[dict]:
    """Return each document with its ``status`` and, if valid, its parsed ``content``."""
    return [{**doc, **_decode(doc["kind"], doc["body"])} for doc in documents]


def filter_valid_documents(decoded: list[dict], kinds, *datasets) -> list[dict]:
    return [
        doc
        for doc in decoded
        if doc["status"] == "sound"
        and doc["kind"] in kinds
        and (not datasets or doc["dataset"] in datasets)
    ]


def _decode(kind, body):
    if not (body or "").strip(" \t\r\n"):
        return {"status": "empty"}
    try:
        value = json.loads(body, parse_constant=int)
    except ValueError:
        return {"status": "malformed"}
    try:
        return {"status": "sound", "content": _PARSERS[kind](value)}
    except _SHAPE_ERRORS:
        return {"status": "wrong_shape"}


def _require_type(value, *types):
    assert type(value) in types
    return value


def _parse_number(value):
    return None if value is None else float(_require_type(value, int, float))


def _parse_strings(values):
    return [_require_type(value, str) for value in _require_type(values, list)]


def _ids(values):
    return _parse_strings([value["id"] for value in _require_type(values, list)])


def _parse_position(text):
    assert re.fullmatch("[0-9]+", text)
    return int(text)


def _parse_codes(category):
    index = category.get("index")
    if index is None:
        (code,) = _require_type(category["label"], dict)
        return [code]
    if isinstance(index, list):
        return _parse_strings(index)
    code_by_position = {
        _parse_number(position): code for code, position in index.items()
    }
    return [code_by_position[position] for position in range(len(index))]


def _parse_cube(value, container_type):
    if isinstance(value.get("dataset"), dict) and "dimension" in value["dataset"]:
        value = value["dataset"]
    dimensions = _require_type(value["dimension"], dict)
    names, sizes = (
        value[key] if isinstance(value.get(key), list) else dimensions[key]
        for key in ("id", "size")
    )
    axes = {
        name: _parse_codes(dimensions[name]["category"])
        for name in _parse_strings(names)
    }
    assert [len(codes) for codes in axes.values()] == list(
        map(_parse_number, _require_type(sizes, list))
    )
    raw_values = _require_type(value["value"], container_type)
    offsets = (
        range(len(raw_values))
        if container_type is list
        else map(_parse_position, raw_values)
    )
    numbers = dict(
        zip(
            offsets,
            map(
                _parse_number,
                raw_values if container_type is list else raw_values.values(),
            ),
        )
    )
    cells = [
        (offset, dict(zip(axes, codes)), numbers[offset])
        for offset, codes in enumerate(itertools.product(*axes.values()))
        if numbers.get(offset) is not None
    ]
    return Cube(axes, cells, len(raw_values) < math.prod(sizes))


def _parse_sdmx(value):
    levels = value["data"]["structures"][0]["dimensions"]
    dimensions, (periods, *_) = (
        [_ids(dimension["values"]) for dimension in _require_type(levels[level], list)]
        for level in ("series", "observation")
    )
    observations = []
    for key, series in value["data"]["dataSets"][0]["series"].items():
        codes = [
            ids[_parse_position(part)]
            for ids, part in zip(dimensions, key.split(":"), strict=True)
        ]
        for text, elements in series["observations"].items():
            position = _parse_position(text)
            number = _parse_number(_require_type(elements, list)[0])
            observations.append((key, position, codes, periods[position], number))
    return [observation for observation in observations if observation[-1] is not None]


def _parse_daily(value):
    columns = dict(_require_type(value["daily"], dict))
    days = _parse_strings(columns.pop("time"))
    assert all(
        len(_require_type(column, list)) == len(days) for column in columns.values()
    )
    return Daily(
        days,
        {name: list(map(_parse_number, column)) for name, column in columns.items()},
    )


def _parse_metadata(value):
    variables = _require_type(value["variables"], list)
    assert all(variable["values"] for variable in variables)
    return [
        (_require_type(variable["code"], str), _parse_strings(variable["values"]))
        for variable in variables
    ]


_PARSERS = {
    "sparse": lambda value: _parse_cube(value, dict),
    "dense": lambda value: _parse_cube(value, list),
    "sdmx": _parse_sdmx,
    "daily": _parse_daily,
    "listing": _ids,
    "metadata": _parse_metadata,
}


def _filter_cells(cubes, filters):
    """Yield (document, codes, value) for each cell whose codes match the regexes in ``filters``."""
    for doc in cubes:
        for _, codes, value in doc["content"].cells:
            if all(
                name in codes and re.fullmatch(filters[name], codes[name])
                for name in filters
            ):
                yield doc, codes, value


_ANY = "(?s).*"
_YEAR = "[0-9]{4}"
_COUNTRY = "|".join(COUNTRIES)


def resolve_selections(decoded):
    """Yield the selected table and code for each run and variable."""
    sorted_docs = sorted(decoded, key=lambda doc: doc["doc_id"])
    listings = {
        doc["run_id"]: doc["content"]
        for doc in filter_valid_documents(sorted_docs, ["listing"], "vkm")
    }
    metadata_docs = filter_valid_documents(sorted_docs, ["metadata"], "vkm")
    metadata = {
        (doc["run_id"], doc["subject"]): doc["content"] for doc in metadata_docs
    }
    for run_id, tables in listings.items():
        for variable, available_codes in dict(
            metadata.get((run_id, *tables[:1]), [])
        ).items():
            if variable in ("Toimiala", "Muuttuja", "Tiedot"):
                has_preferred_code = variable == "Toimiala" and "G47" in available_codes
                yield run_id, variable, tables[0], (
                    "G47" if has_preferred_code else available_codes[0]
                )


def buying_online(decoded, vintages=("isoc_ec_ibuy", "isoc_ec_ib20")):
    series = {"indic_is": "I_BLT12", "ind_type": "IND_TOTAL", "unit": "PC_IND"}
    cubes = filter_valid_documents(decoded, ["sparse"], *vintages)
    for doc, codes, value in _filter_cells(
        cubes, {"geo": _COUNTRY, "time": _YEAR, **series}
    ):
        yield codes["geo"], int(codes["time"]), *series.values(), value, doc[
            "fetched_at"
        ]


def consumer_confidence(decoded):
    filters = {"geo": _COUNTRY, "indic": "BS-CSMCI", "s_adj": "SA", "time": _ANY}
    for doc, codes, value in _filter_cells(
        filter_valid_documents(decoded, ["sparse"], "ei_bsco_m"), filters
    ):
        yield codes["geo"], codes["time"], "BS-CSMCI", value, doc["fetched_at"]


def confidence_norway(decoded):
    for doc in filter_valid_documents(decoded, ["sdmx"], "MEI"):
        for _, _, codes, period, value in doc["content"]:
            if codes[:2] == ["NOR", "CSCICP03"] and "2014-01" <= period <= "2025-12":
                yield "NO", period, value, doc["fetched_at"]


def national_retail(decoded):
    selections = {
        (run_id, table, name): code
        for run_id, name, table, code in resolve_selections(decoded)
    }
    se_filters = {
        "geo": "SE",
        "s_adj": "NSA",
        "unit": "I21",
        "nace_r2": "G47",
        "indic_bt": _ANY,
    }
    fi_filters = dict.fromkeys(["Toimiala", "Muuttuja", "Tiedot"], _ANY)

    def select_cells(dataset, **filters):
        return _filter_cells(
            filter_valid_documents(decoded, ["sparse", "dense"], dataset), filters
        )

    for doc, codes, value in select_cells("sts_trtu_m", **se_filters, time=_ANY):
        if codes["indic_bt"] == doc["content"].axes["indic_bt"][0]:
            yield "SE", codes["time"].replace("M", "-"), value, "SCB", doc["fetched_at"]
    for doc, codes, value in select_cells(
        "07129", NACE="47", ContentsCode="VolumUjustert", Tid=_ANY
    ):
        yield "NO", codes["Tid"], value, "SSB", doc["fetched_at"]
    dk_filters = {"BRANCHEDB25UDVALG": "G47", "INDEKSTYPE": "MAENGDE"}
    for doc, codes, value in select_cells("DETA212A", **dk_filters, Tid=_ANY):
        yield "DK", codes["Tid"], value, "DST", doc["fetched_at"]
    for doc, codes, value in select_cells("vkm", **fi_filters, Kuukausi=_ANY):
        if all(
            codes[name] == selections.get((doc["run_id"], doc["subject"], name))
            for name in fi_filters
        ):
            yield "FI", codes["Kuukausi"], value, "StatFin", doc["fetched_at"]


def _filter_complete_cubes(decoded, dataset):
    return [
        doc
        for doc in filter_valid_documents(decoded, ["dense"], dataset)
        if not doc["content"].is_short
    ]


def nicotine_sweden(decoded):
    labels = {
        "Ålder": {"31": "16-29", "32": "30-44", "33": "45-64", "34": "65-84"},
        "Kön": {"01": "female", "02": "male"},
        "Användning av tobaks- och nikotinprodukter": {
            "09": "snus",
            "22": "nicotine_pouch",
        },
    }
    filters = {name: "|".join(label_by_code) for name, label_by_code in labels.items()}
    filters |= {"Andel och konfidensintervall": "01", "År": _YEAR}
    for doc, codes, value in _filter_cells(
        _filter_complete_cubes(decoded, "tobacco_habits"), filters
    ):
        cell_labels = (
            label_by_code[codes[name]] for name, label_by_code in labels.items()
        )
        yield "SE", int(codes["År"]), *cell_labels, value, "FHM", doc["fetched_at"]


def nicotine_norway(decoded):
    age_pattern = "16-24|25-34|35-44|45-54|55-64|65-79"
    filters = {
        "ContentsCode": "DagSnus",
        "Kjonn": "1|2",
        "Alder": age_pattern,
        "Tid": _YEAR,
    }
    for doc, codes, value in _filter_cells(
        _filter_complete_cubes(decoded, "07692"), filters
    ):
        group = codes["Alder"], {"1": "male", "2": "female"}[codes["Kjonn"]]
        yield "NO", int(codes["Tid"]), *group, "snus", value, "SSB", doc["fetched_at"]


def weather_daily(decoded, cities):
    """Yield raw weather rows in ascending order of fetch time."""
    country_by_city = {
        city_row["city"]: city_row["country_code"] for city_row in cities
    }
    for doc in sorted(
        filter_valid_documents(decoded, ["daily"]),
        key=lambda d: (d["fetched_at"], d["doc_id"]),
    ):
        city = doc["subject"]
        fetched_at = doc["fetched_at"]
        last_day = str((fetched_at + timedelta(hours=1)).date())
        for n, day in enumerate(doc["content"].days):
            if (
                city in country_by_city
                and _is_valid_date(day)
                and "2014-01-01" <= day <= last_day
            ):
                row = {
                    name: values[n] for name, values in doc["content"].readings.items()
                }
                code = (
                    None if row.get("weathercode") is None else int(row["weathercode"])
                )
                yield day, *map(row.get, WEATHER_MEASURES), code, city, country_by_city[
                    city
                ], fetched_at


def _is_valid_date(text):
    try:
        return str(date.fromisoformat(text)) == text
    except ValueError:
        return False
