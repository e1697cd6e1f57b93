"""Brute-force reference implementations shared by several tests."""

import hashlib
import re
from itertools import combinations

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text, shingle_size=3):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def sha256_concat(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(document):
    doc_id, text, lang, source, n_chars = document
    values = (doc_id, source, lang, n_chars, text)
    return sha256_concat(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(digest, proof):
    for left_siblings, right_siblings in proof:
        digest = sha256_concat(left_siblings, digest, right_siblings)
    return digest


def _build_merkle_tree(digests, fan_out):
    """Return the Merkle root of ``digests`` and each leaf's proof, as its left and right siblings at each level."""
    positions, proofs = range(len(digests)), [[] for _ in digests]
    while len(digests) > 1:
        sibling_groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for position, proof in zip(positions, proofs):
            siblings, offset = sibling_groups[position // fan_out], position % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        digests, positions = [
            sha256_concat(*siblings) for siblings in sibling_groups
        ], [position // fan_out for position in positions]
    return digests[0], proofs


def build_merkle_proofs(documents, fan_out=16):
    """Return ``(document, leaf hash, source subtree root, root, proof)`` for each document, in leaf order."""
    by_source = {}
    for row in sorted(
        documents, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    ):
        by_source.setdefault((row[3] is not None, (row[3] or "").encode()), []).append(
            row
        )
    groups = [rows for _, rows in sorted(by_source.items())]
    subtrees = [
        _build_merkle_tree(list(map(leaf_hash, rows)), fan_out) for rows in groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, leaf_hash(row), subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]
