"""Brute-force reference implementation of the conversation prefix trie."""

import hashlib
from collections import defaultdict

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per node, with its aggregates and a digest of conversation IDs ending there."""
    node_conv_ids = defaultdict(list)
    children = defaultdict(dict)
    ending_conv_ids = defaultdict(list)
    nodes = [(None, 0, "")]
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        node_conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            if turn not in children[node]:
                children[node][turn] = len(nodes)
                nodes.append((node, depth, turn[1]))
            node = children[node][turn]
            node_conv_ids[node].append(conv_id)
        ending_conv_ids[node].append(conv_id)

    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(node_conv_ids, reverse=True):
        parent, depth, text = nodes[node]
        child_nodes, conv_count = children[node].values(), len(node_conv_ids[node])
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = (conv_count - 1) * len(text) + sum(
            saved_tokens[child] for child in child_nodes
        )
        parent_conv_id = None if parent is None else node_conv_ids[parent][0]
        digest = hashlib.sha256(
            ",".join(map(str, ending_conv_ids[node])).encode()
        ).hexdigest()
        totals = (conv_count, len(child_nodes), leaf_counts[node], saved_tokens[node])
        rows.append((node_conv_ids[node][0], depth, parent_conv_id, *totals, digest))
    return rows
