"""Rebuild a SentencePiece model from its protobuf as a Hugging Face tokenizers pipeline."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from lendsight.llm.vocabulary import (
    SPACE_MARKER,
    Encoder,
    encode_texts,
    concat_segments,
    build_word_encoder,
)


class SentencePieceModel:
    """A parsed SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        proto = protobuf.ModelProto.FromString(content)
        type_name = protobuf.ModelProto.SentencePiece.Type.Name
        self.training = proto.trainer_spec
        self.normalizing = proto.normalizer_spec
        self.method = protobuf.TrainerSpec.ModelType.Name(self.training.model_type)
        self.pieces = [(entry.piece, type_name(entry.type)) for entry in proto.pieces]
        self.scores = {
            entry.piece: entry.score
            for entry in proto.pieces
            if type_name(entry.type) == "NORMAL"
        }

    @property
    def is_standard(self) -> bool:
        """Whether this is BPE or unigram with prefix space markers and no user-defined or unused pieces."""
        return (
            self.method in ("BPE", "UNIGRAM")
            and self.normalizing.escape_whitespaces
            and not self.training.treat_whitespace_as_suffix
            and not any(kind in ("USER_DEFINED", "UNUSED") for _, kind in self.pieces)
        )

    @property
    def is_local(self) -> bool:
        """Whether text tokenizes independently on each side of a boundary that no piece spans.

        Merges only produce vocabulary pieces, so this holds for BPE unless the normalizer rewrites
        text or adjacent unknown characters are fused.
        """
        return (
            self.is_standard
            and self.method == "BPE"
            and self.training.byte_fallback
            and not self.normalizing.precompiled_charsmap
            and not self.normalizing.remove_extra_whitespaces
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the model's normalizer, space marker, vocabulary and byte fallback."""
        if not self.is_standard:
            raise ValueError(
                "only BPE and unigram models with ordinary pieces can be rebuilt"
            )
        tokenizer = Tokenizer(
            self._merging() if self.method == "BPE" else self._unigram()
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        return tokenizer

    def decoder(self) -> Callable[[pa.ListArray], list[str]]:
        """Return a batch decoder that maps each token ID to a fixed byte sequence."""

        def token_to_bytes(token: str, kind: str) -> bytes:
            if kind == "BYTE":
                return bytes([int(token.strip("<>"), 16)])
            return (
                b"" if kind == "CONTROL" else token.replace(SPACE_MARKER, " ").encode()
            )

        kinds = (kind for _, kind in self.pieces)
        token_bytes = pa.array(
            list(map(token_to_bytes, self._spellings(), kinds)), pa.large_binary()
        )
        prefix = b" " if self.normalizing.add_dummy_prefix else b""

        def decode(sequences: pa.ListArray) -> list[str]:
            offsets = np.append(0, np.cumsum(sequences.value_lengths()))
            texts = concat_segments(token_bytes.take(sequences.flatten()), offsets)
            return [_decode_utf8(text.removeprefix(prefix)) for text in texts]

        return decode

    def encoder(self, tokenizer: Tokenizer) -> Encoder:
        """Return a batch encoder that encodes per word when the model guarantees identical output."""
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        can_split_words = self.is_local and self.normalizing.add_dummy_prefix
        if not can_split_words or any(map(spans_words, self.scores)):
            return lambda texts: encode_texts(tokenizer, texts)
        byte_lengths = [
            1 if kind == "BYTE" else len(piece.replace(SPACE_MARKER, " ").encode())
            for piece, kind in self.pieces
        ]
        return build_word_encoder(tokenizer, np.array(byte_lengths), prefix=" ")

    def _normalizer(self) -> normalizers.Normalizer:
        steps = []
        if self.normalizing.precompiled_charsmap:
            steps.append(normalizers.Precompiled(self.normalizing.precompiled_charsmap))
        if self.normalizing.remove_extra_whitespaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        if self.normalizing.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def _spellings(self) -> list[str]:
        """Return the token strings in ID order.

        Pre-tokenized text contains no spaces, so prefixing control tokens with a space prevents
        input text from matching them.
        """
        return [
            {"UNKNOWN": self.training.unk_surface, "CONTROL": f" {piece}"}.get(
                kind, piece
            )
            for piece, kind in self.pieces
        ]

    def _merging(self) -> models.Model:
        # SentencePiece breaks score ties with the leftmost merge, so runs merge left to right.
        ranked_merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in self.scores.items()
            for split in range(1, len(piece))
            if piece[:split] in self.scores and piece[split:] in self.scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(self._spellings())},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.training.unk_surface,
            fuse_unk=True,
            byte_fallback=self.training.byte_fallback,
        )

    def _unigram(self) -> models.Model:
        tokens = self._spellings()
        # A byte piece must score below its six characters combined, or literal text could match it.
        penalty_score = 7 * min(self.scores.values(), default=0.0) - 1
        return models.Unigram(
            [(token, self.scores.get(token, penalty_score)) for token in tokens],
            tokens.index(self.training.unk_surface),
            self.training.byte_fallback,
        )


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )
