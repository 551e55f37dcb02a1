"""Export and import a regression ensemble as a node table for external auditing and scoring.

Trees are numbered from 1. The root is node 1, and node k sends rows whose feature is below its threshold to node 2k and
the rest to node 2k + 1. A prediction is the base score plus the value of the leaf that the row reaches in each tree.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from thumbcast.models.boosting.model import NODE_SCHEMA, BoostedModel
from thumbcast.operators.preparation import Preparation

EXPORT_SCHEMA = """
    tree_no INT, node_id INT, tree_features ARRAY<STRING>, feature STRING, threshold DOUBLE, node_rows BIGINT,
    gain DOUBLE, value DOUBLE, base_score DOUBLE"""


def export_nodes(model: BoostedModel) -> list[dict]:
    """Return one record per node. Feature, threshold and gain are null for leaves."""
    if model.classes or model.category:
        raise ValueError("only regression trees on numeric inputs can be exported")
    records, input_names = [], model.input_names
    for node in model.nodes.to_pylist():
        if node["node"] == 0:
            node_ids = {0: 1}
            tree_features = [input_names[index] for index in node["inputs"]]
        node_id = node_ids[node["node"]]
        is_split = node["left"] >= 0
        if is_split:
            node_ids |= {node["left"]: 2 * node_id, node["left"] + 1: 2 * node_id + 1}
        records.append(
            {
                "tree_no": node["tree"] + 1,
                "node_id": node_id,
                "tree_features": tree_features,
                "feature": input_names[node["input"]] if is_split else None,
                "threshold": (
                    math.nextafter(node["threshold"], math.inf) if is_split else None
                ),
                "node_rows": node["rows"],
                "gain": node["gain"],
                "value": node["value"][0],
                "base_score": model.base[0],
            }
        )
    return records


def import_nodes(records: Sequence[dict]) -> BoostedModel:
    """Rebuild a model from exported records. Imputation values are not exported, so missing values become 0."""
    input_names = sorted(
        {name for record in records for name in record["tree_features"]}
    )
    nodes = []
    for _, tree_records in groupby(
        sorted(records, key=itemgetter("tree_no", "node_id")), itemgetter("tree_no")
    ):
        tree_records = list(tree_records)
        index_by_id = {
            record["node_id"]: index for index, record in enumerate(tree_records)
        }
        nodes += [
            {
                "tree": record["tree_no"] - 1,
                "node": index,
                "left": index_by_id.get(2 * record["node_id"], -1),
                "input": record["feature"] and input_names.index(record["feature"]),
                "threshold": record["feature"]
                and math.nextafter(record["threshold"], -math.inf),
                "rows": record["node_rows"],
                "gain": record["gain"],
                "value": [record["value"]],
                "inputs": (
                    None
                    if index
                    else sorted(map(input_names.index, record["tree_features"]))
                ),
            }
            for index, record in enumerate(tree_records)
        ]
    depth = max(record["node_id"] for record in records).bit_length() - 1
    base = [records[0]["base_score"]]
    return BoostedModel(
        Preparation(dict.fromkeys(input_names, 0.0)),
        pa.Table.from_pylist(nodes, NODE_SCHEMA),
        depth,
        base,
    )
