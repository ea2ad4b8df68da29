"""In-memory reference implementation of Merkle trees, used to verify the stored trees."""

import hashlib
from itertools import groupby

Proof = list[tuple[str, str]]


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated `parts`."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    """Compute the leaf hash of a document from its length-prefixed fields."""
    fields = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def folded(leaf: str, proof: Proof) -> str:
    """Recompute the root hash from `leaf` and its inclusion `proof`."""
    for left, right in proof:
        leaf = digest(left, leaf, right)
    return leaf


def build_tree(leaves: list[str], arity: int) -> tuple[str, list[Proof]]:
    """Build a Merkle tree and return its root hash and each leaf's inclusion proof."""
    nodes, leaves_per_node, proofs = leaves, 1, [[] for _ in leaves]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_manifest_entries(
    rows: list[dict], arity: int = 2
) -> list[tuple[int | None, str, str, str, Proof]]:
    """Return the ID, leaf hash, partition root, root and inclusion proof of each document."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            compute_leaf_hash(row),
        )

    partitions = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [
        build_tree([compute_leaf_hash(row) for row in partition], arity)
        for partition in partitions
    ]
    root, partition_proofs = build_tree([subroot for subroot, _ in trees], arity)
    return [
        (row["doc_id"], compute_leaf_hash(row), subroot, root, proof + partition_proof)
        for partition, (subroot, proofs), partition_proof in zip(
            partitions, trees, partition_proofs, strict=True
        )
        for row, proof in zip(partition, proofs, strict=True)
    ]
