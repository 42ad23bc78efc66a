"""Decode JSON-stat cubes, which index multidimensional values by a single flat offset.

A dense cube stores its values in an array, and a sparse cube maps offsets to values. Both are
parsed into the same ``content`` struct:

* ``axes``: each dimension's ``name``, its ``codes`` by position, and its ``stride``, the offset
  difference between adjacent codes. The layout is row-major: the last dimension varies fastest.
* ``cells``: the ``cell_offset`` and ``cell_value`` of each non-null, in-bounds value.
* ``is_short``: whether the cube has fewer values than its capacity.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.decoders.documents import DocumentFormat, filter_valid
from statloom.functions import rules
from statloom.functions import variants as V
from statloom.functions.labels import CodeFilter, has_codes

_CUBE_SCHEMA = (
    "struct<id:variant,size:variant,dimension:map<string,variant>,value:variant>"
)
_MAX_OFFSET = 2**63 - 1


def _parse_cube(json: Column) -> Column:
    def dataset_or_root(dataset: Column) -> Column:
        return F.when(dataset["dimension"].isNotNull(), dataset).otherwise(
            json.try_cast(_CUBE_SCHEMA)
        )

    raw_cube = V.bind(
        F.try_variant_get(json, "$.dataset", _CUBE_SCHEMA), dataset_or_root
    )
    parsed_cube = V.bind(
        raw_cube,
        lambda cube: F.struct(
            _parse_axes(cube).alias("axes"), _parse_values(cube).alias("values")
        ),
    )
    return V.bind(
        parsed_cube, lambda cube: _build_cube_content(cube["axes"], cube["values"])
    )


def _parse_axes(cube: Column) -> Column:
    """Parse each dimension's name and codes; return null if they don't match the declared sizes."""

    def get_dimension(name: Column | str) -> Column:
        return F.try_element_at(cube["dimension"], F.lit(name))

    def build_axis(name: Column) -> Column:
        return F.struct(
            name.alias("name"),
            _parse_dimension_codes(get_dimension(name)).alias("codes"),
        )

    def get_sizes(axes: Column) -> Column:
        return V.transform_or_null(
            axes, lambda axis: F.array_size(axis["codes"]).cast("double")
        )

    names = F.coalesce(V.as_texts(cube["id"]), V.as_texts(get_dimension("id")))
    sizes = F.coalesce(V.as_numbers(cube["size"]), V.as_numbers(get_dimension("size")))
    return V.bind(
        F.transform(names, build_axis),
        lambda axes: F.when(get_sizes(axes) == sizes, axes),
    )


def _parse_dimension_codes(dimension: Column) -> Column:
    """Parse a dimension's ordered codes from an index map, an index array or a single label."""
    label_codes = F.map_keys(V.as_object(V.get_path(dimension, "$.category.label")))
    single_code = F.when(F.array_size(label_codes) == 1, label_codes)
    return V.bind(
        V.get_path(dimension, "$.category.index"),
        lambda index: F.when(
            index.isNull() | F.is_variant_null(index), single_code
        ).otherwise(
            F.coalesce(
                V.bind(V.as_object(index), _codes_by_position), V.as_texts(index)
            )
        ),
    )


def _codes_by_position(index: Column) -> Column:
    positions = V.as_doubles(F.map_values(index)).alias("position")
    sorted_entries = F.sort_array(
        F.arrays_zip(positions, F.map_keys(index).alias("code"))
    )
    return V.null_if_any_null(
        F.transform(
            sorted_entries,
            lambda entry, i: F.when(entry["position"] == i, entry["code"]),
        )
    )


def _parse_values(cube: Column) -> Column:
    """Parse the values and their offsets; return null if the layout doesn't match ``kind``."""

    def parse_sparse(value_map: Column) -> Column:
        offsets = F.map_keys(value_map)
        return F.arrays_zip(
            F.when(V.all_digits(offsets), offsets.try_cast("array<long>")).alias(
                "cell_offset"
            ),
            V.as_doubles(F.map_values(value_map)).alias("cell_value"),
        )

    dense_values = F.transform(
        V.as_numbers(cube["value"]),
        lambda value, i: F.struct(
            i.cast("long").alias("cell_offset"), value.alias("cell_value")
        ),
    )
    is_dense = F.col("kind") == "dense"
    return F.when(is_dense, dense_values).otherwise(
        V.bind(V.as_object(cube["value"]), parse_sparse)
    )


def _build_cube_content(axes: Column, values: Column) -> Column:
    def with_stride(axis: Column, i: Column) -> Column:
        return axis.withField(
            "stride", _cube_capacity(F.slice(axes, i + 2, F.size(axes)))
        )

    def build_content(capacity: Column) -> Column:
        cells = F.filter(
            values,
            lambda v: v["cell_value"].isNotNull() & (v["cell_offset"] < capacity),
        )
        return F.struct(
            F.transform(axes, with_stride).alias("axes"),
            cells.alias("cells"),
            (F.size(values) < capacity).alias("is_short"),
        )

    return F.when(
        axes.isNotNull() & values.isNotNull(),
        V.bind(_cube_capacity(axes), build_content),
    )


def _cube_capacity(axes: Column) -> Column:
    """Return the product of the dimension sizes, capped at ``_MAX_OFFSET``.

    The product can overflow for a sparse cube. Capping is safe because no offset is that large.
    """
    return F.aggregate(
        axes,
        F.lit(1).cast("long"),
        lambda acc, axis: F.coalesce(
            F.try_multiply(acc, F.array_size(axis["codes"])), F.lit(_MAX_OFFSET)
        ),
    )


def _count_cells(content: Column) -> Column:
    return F.array_size(content["cells"])


CUBES = DocumentFormat(("sparse", "dense"), _parse_cube, _count_cells)
SPARSE_CUBES = DocumentFormat(("sparse",), _parse_cube, _count_cells)
DENSE_CUBES = DocumentFormat(("dense",), _parse_cube, _count_cells)


def explode_cube_cells(cubes_df: DataFrame, sort_dimensions: bool = False) -> DataFrame:
    """Explode valid cubes into one row per cell: ``cell_offset``, ``cell_value``, ``coordinates``.

    Coordinates are formatted as ``geo=SE|time=2020``, with the dimensions in cube order, or sorted
    by name if ``sort_dimensions`` is set. The other columns of ``cubes_df`` pass through.
    """

    def prefix_codes(axis: Column) -> Column:
        labels = F.transform(
            axis["codes"], lambda code: F.concat(axis["name"], F.lit("="), code)
        )
        return axis.withField("codes", labels)

    def with_coordinates(axes: Column, cell: Column) -> Column:
        def get_label(axis: Column) -> Column:
            n_strides = F.call_function("div", cell["cell_offset"], axis["stride"])
            return axis["codes"][n_strides % F.size(axis["codes"])]

        return cell.withField(
            "coordinates", F.array_join(F.transform(axes, get_label), "|")
        )

    ordered_axes = (
        F.sort_array("content.axes") if sort_dimensions else F.col("content.axes")
    )
    cells = V.bind(
        F.transform(ordered_axes, prefix_codes),
        lambda axes: F.transform(
            "content.cells", lambda cell: with_coordinates(axes, cell)
        ),
    )
    return filter_valid(cubes_df).select("*", F.inline(cells)).drop("content")


def slice_cubes(cubes_df: DataFrame, selection: Mapping[str, CodeFilter]) -> DataFrame:
    """Return the matching cells of valid cubes: ``cell_value`` and a column per selected dimension.

    ``selection`` maps each dimension to a code, a collection of codes, a column holding each cube's
    code, or ``ANY_CODE``. A cube that is missing one of the dimensions produces no rows. The other
    columns of ``cubes_df`` pass through.
    """
    axis_cols = {name: f"_axis_{i}" for i, name in enumerate(selection)}
    code_exprs = {
        name: F.expr(
            f"get({axis}.codes, int(cell_offset DIV {axis}.stride % size({axis}.codes)))"
        )
        for name, axis in axis_cols.items()
    }
    return (
        filter_valid(cubes_df)
        .withColumns({axis: _get_axis(name) for name, axis in axis_cols.items()})
        .selectExpr("*", "inline(content.cells)")
        .withColumns(code_exprs)
        .filter(has_codes(**selection))
        .drop("content", "cell_offset", *axis_cols.values())
    )


def first_code(dimension: str) -> Column:
    """Return each cube's first code for ``dimension``, for use in a ``slice_cubes`` selection."""
    return F.get(_get_axis(dimension)["codes"], 0)


def _get_axis(name: str) -> Column:
    position = f"int(array_position(content.axes.name, {rules.literal(name)}))"
    return F.expr(f"get(content.axes, {position} - 1)")
