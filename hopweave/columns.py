"""Column and split names shared across the library."""

SRC = "src_node_id"
DST = "dst_node_id"

SPLITS = ("train", "val", "test")
MASKS = tuple(f"{split}_mask" for split in SPLITS)

# Sentinel for nodes whose label must not be used in training.
NO_LABEL = -1

NODE_COLUMNS = ("node_id", "features", "label", *MASKS)

INVALID_GRAPH_MESSAGE = (
    "node ids must be unique, and every end of an edge must be a node"
)
