"""Flatten arbitrarily nested JSON into leaf values, breadth-first, using built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    size_or_zero,
    let,
    alias_columns,
    make_struct,
    translate,
)
from lineloom.functions.documents import (
    Json,
    json_root,
    may_exceed_limits,
    nesting_depth,
)

_NODES_TYPE = "array<struct<path:string,value:variant>>"

# Maps Spark type names to non-numeric leaf types. Objects and arrays are leaves only when empty.
_LEAF_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT<>": "object",
    "ARRAY<VOID>": "list",
}


def leaves(text: ColumnOrName) -> Column:
    """Return all leaves of a JSON object as (`path`, `value`) structs, or null for any other input.

    Paths identify array elements by name if they have one, otherwise by index.
    An object that exceeds Spark's parser depth or size limits yields a single leaf with a null value.
    """

    def expand_level(acc: Column, _: Column) -> Column:
        def build_next_state(children: Column) -> Column:
            new_leaves = F.filter(
                acc["level"], lambda _, index: size_or_zero(children[index]) == 0
            )
            return make_struct(
                level=F.flatten(F.array_compact(children)),
                leaves=F.concat(acc["leaves"], new_leaves),
            )

        return let(F.transform(acc["level"], _children), build_next_state)

    def collect_leaves(root: Column) -> Column:
        initial = make_struct(
            level=F.array(make_struct(path=F.lit("$"), value=root)),
            leaves=F.array().cast(_NODES_TYPE),
        )
        result = F.aggregate(
            F.array_repeat(F.lit(True), nesting_depth(text) + 1), initial, expand_level
        )
        fallback = F.when(root.isNull() & may_exceed_limits(text), initial["level"])
        return F.when(Json(root).is_object, result["leaves"]).otherwise(fallback)

    return let(json_root(text).read("variant"), collect_leaves)


def leaf_columns(value: ColumnOrName) -> list[Column]:
    """Return a leaf's `value_type`, `text_value` and `number_value` columns, null where not applicable."""
    leaf_type = F.coalesce(
        translate(F.schema_of_variant(value), _LEAF_TYPES), F.lit("number")
    )
    return alias_columns(
        value_type=F.when(F.isnull(value), "beyond_limits").otherwise(leaf_type),
        text_value=F.when(leaf_type.isin("string", "boolean"), Json(value).text),
        number_value=F.when(leaf_type == "number", Json(value).read("double")),
    )


def _children(node: Column) -> Column:
    """Return the child nodes of an object or array, or null for other values."""
    path, value = node["path"], Json(node["value"])

    def member_to_node(entry: Column) -> Column:
        return make_struct(
            path=F.concat(path, F.lit("."), entry["key"]), value=entry["value"]
        )

    def element_to_node(item: Column, index: Column) -> Column:
        name = Json(item)["name"]
        label = F.when(F.schema_of_variant(name.read("variant")) == "STRING", name.text)
        return make_struct(
            path=F.concat(
                path, F.lit("["), label.otherwise(index.cast("string")), F.lit("]")
            ),
            value=item,
        )

    return F.coalesce(
        F.transform(F.map_entries(value.members), member_to_node),
        F.transform(value.items, element_to_node),
    )
