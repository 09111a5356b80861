"""Derive the name of an RDD execution from its dependency tree."""

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tree_name(nodes: Column) -> Column:
    """Build the root node's name from one plan's nodes, which must be sorted by descending position.

    Each node has a `position`, its `parent`'s position, a `given` name, a `label`, and a
    `fallback` label that is used when the given name was inherited from its first dependency.
    """

    def build_root_names(plans: pa.Array) -> pa.Array:
        return pa.array(map(_root_name, plans.to_pylist()), pa.string())

    return F.arrow_udf(build_root_names, "string")(nodes)


def _root_name(nodes: list[dict]) -> str | None:
    dependencies_by_parent = defaultdict(list)
    for node in nodes:
        dependencies = dependencies_by_parent.pop(node["position"], [])[::-1]
        name = node["label"]
        if dependencies:
            given_names, dependency_names = zip(*dependencies)
            if node["fallback"] is not None and node["given"] == given_names[0]:
                name = node["fallback"]
            suffix = "_".join(dependency_names)
            name = suffix if suffix.startswith(name) else f"{name}_{suffix}"
        if node["position"] == 0:
            return name
        dependencies_by_parent[node["parent"]].append((node["given"], name))
    return None
