"""Token ids by the ``tokenizers`` library, each distinct word encoded once."""

from __future__ import annotations

from array import array
from functools import lru_cache

from clickpulse.llm.word_chunks import ChunkEncoder

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others,
#: in order, as the characters from U+0100.
_SHIFTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_CHARACTERS = {b: 0x100 + n for n, b in enumerate(_SHIFTED)}


@lru_cache(maxsize=2)
def token_encoder(tokenizer_file: str, special_tokens: bool = False) -> ChunkEncoder:
    """Encoder of UTF-8 rows by a ``tokenizer.json`` with a byte-level BPE model.

    Nothing is added to the ids. The strings of special tokens in a text are ordinary
    text, or with ``special_tokens`` get those tokens' ids; the file's other added tokens
    always get theirs. Added tokens must be plain strings: those that take in white space
    around them, count only as whole words or are looked for in normalized text raise an
    error. The pre-tokenizer must cut where white space starts and between letters and
    other characters, as those of the GPT-2 and CLIP families do.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = {i: t for i, t in tokenizer.get_added_tokens_decoder().items() if special_tokens or not t.special}
    for token in added.values():
        if token.lstrip or token.rstrip or token.single_word or token.normalized and tokenizer.normalizer:
            raise ValueError(f"{tokenizer_file}: added token {token.content!r} is not a plain string")
    own = {token.content.encode(): array("i", [i]).tobytes() for i, token in added.items()}
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    cut, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    space = cut(normalize(" a"))[0][0][:-1]  # how a space before a word is written, if at all

    def normalized(texts: list[str]) -> list[str]:
        together = normalize("\0".join(texts)).split("\0")  # one call for all; no rule reaches over a null character
        return together if len(together) == len(texts) else [normalize(text) for text in texts]

    def encode(chunks: list[bytes]) -> list[bytes]:
        texts = normalized([chunk.decode() for chunk in chunks])
        ids: dict[str, bytes] = {}
        for text in set(texts):  # chunks that differed in case alone can be the same text now
            word = text[1:] if text[:1] == " " else text
            if word.isalpha():  # one part: the pre-tokenizer has nothing to cut
                written = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                parts = [written if word is text else space + written]
            else:
                parts = [part for part, _ in cut(text)]
            ids[text] = array("i", [token.id for part in parts for token in merge(part)]).tobytes()
        return [own.get(chunk) or ids[text] for chunk, text in zip(chunks, texts, strict=True)]

    return ChunkEncoder(encode, after_letters=True, whole=tuple(own))
