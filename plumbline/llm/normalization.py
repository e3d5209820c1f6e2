"""SentencePiece text normalization that tracks the source offset of each output byte."""

from typing import NamedTuple

import numpy as np

from plumbline.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums

SPACE = ord(" ")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class AlignedText(NamedTuple):
    """Normalized text; ``origins`` holds each byte's source offset, plus a final end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """Precompiled normalization rules: a double-array trie followed by the replacement strings."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Each trie unit packs a label, an end-of-rule flag, and the offset of its children. The
        # unlabelled child stores the offset of the rule's replacement.
        self.labels = units & (1 << 31 | 0xFF)
        self.ends_rule = units >> 8 & 1 == 1
        self.children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self.values = units & (1 << 31) - 1
        self.replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each start's longest match length and its replacement's offset and size, in bytes."""
        match_lengths = np.zeros_like(starts)
        replacement_offsets = np.zeros_like(starts)
        if not len(self.labels):
            return match_lengths, replacement_offsets, match_lengths
        active_idx = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        depth = 0
        while len(active_idx):
            byte = source.take(starts[active_idx] + depth, mode="clip")
            nodes = self.children[nodes] ^ byte
            matches = (self.labels[nodes] == byte) & (
                starts[active_idx] + depth < len(source)
            )
            active_idx = active_idx[matches]
            nodes = nodes[matches]
            depth = depth + 1
            is_terminal = self.ends_rule[nodes]
            match_lengths[active_idx[is_terminal]] = depth
            replacement_offsets[active_idx[is_terminal]] = self.values[
                self.children[nodes[is_terminal]]
            ]
        return (
            match_lengths,
            replacement_offsets,
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets,
        )


class Normalizer(NamedTuple):
    """Applies a model's normalization rules and whitespace options."""

    rules: CharacterMap
    add_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    mark_spaces: bool

    def _rewritten(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply rules left to right by longest match, copying unmatched characters unchanged.

        Returns the output, plus the source offset and output byte count of each replacement or copy.
        """
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        char_lengths = np.diff(starts, append=len(source))
        match_lengths, replacement_offsets, sizes = self.rules.longest_rules(
            source, starts
        )
        if not match_lengths.any():
            return source, starts, char_lengths

        start_mask = np.ones(len(starts), bool)
        next_idx = 0
        for idx in np.flatnonzero(match_lengths > char_lengths):
            if idx >= next_idx:
                next_idx = np.searchsorted(starts, starts[idx] + match_lengths[idx])
                start_mask[idx + 1 : next_idx] = False
        has_match = match_lengths[start_mask] > 0
        starts = starts[start_mask]
        replacement_offsets = replacement_offsets[start_mask]
        sizes = np.where(has_match, sizes[start_mask], char_lengths[start_mask])
        output = source.take(concat_ranges(starts, sizes), mode="clip")
        replacement_bytes = self.rules.replacements[
            concat_ranges(replacement_offsets[has_match], sizes[has_match])
        ]
        output[np.repeat(has_match, sizes)] = replacement_bytes
        return output, starts, sizes

    def __call__(self, text: bytes) -> AlignedText:
        output, starts, sizes = self._rewritten(text)
        source_offsets = np.repeat(starts, sizes)
        is_space = output == SPACE
        if self.squeeze_spaces:
            starts = starts[
                (sizes != 1) | (segment_sums(is_space, sizes_to_offsets(sizes)) == 0)
            ]
            keep_mask = ~(is_space & np.insert(is_space, 0, True)[:-1])
            output = output[keep_mask]
            source_offsets = source_offsets[keep_mask]
            is_space = is_space[keep_mask]
        if not len(starts):
            return AlignedText(b"", np.zeros(1, np.int64))

        space = SPACE_MARK if self.mark_spaces else b" "
        output = output.tobytes().replace(b" ", space)
        source_offsets = np.append(
            np.repeat(source_offsets, np.where(is_space, len(space), 1)), len(text)
        )
        if self.add_space and not self.space_as_suffix:
            output = space + output
            source_offsets = np.append([starts[0]] * len(space), source_offsets)
        if self.squeeze_spaces:
            output = output.decode().rstrip(space.decode()).encode()
            source_offsets = source_offsets[: len(output) + 1]
        if self.add_space and self.space_as_suffix:
            output = output + space
            source_offsets = np.append(
                source_offsets, [source_offsets[-1]] * len(space)
            )
        return AlignedText(output, source_offsets)
