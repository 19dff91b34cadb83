"""Token ids of text columns against those that the tokenizer library gives for each text."""

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowetl.llm import wordids
from flowetl.llm.queries import tokenizer_file

TEXTS = ["one two  three, one's two", None, "", "two drei ünï 漢字 <|endoftext|>\n\n four", "one two three four five six seven", "  \t x"]


@pytest.mark.parametrize("without", [None, "x"])
@pytest.mark.parametrize("remembered", [3, 1 << 20])
def test_few_slots_and_a_missing_byte(monkeypatch, without, remembered):
    definition = json.loads(tokenizer_file("byte_bpe_50k.json"))
    if without:
        model = definition["model"]
        model["vocab"] = {token: i for token, i in model["vocab"].items() if without not in token}
        model["merges"] = [m for m in model["merges"] if without not in "".join(m)]
    definition = json.dumps(definition)
    monkeypatch.setattr(wordids, "SLOT_BITS", 2)  # so that most words push another one out
    monkeypatch.setattr(wordids, "REMEMBERED", remembered)
    encoder, library = wordids.WordEncoder(definition), Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    for texts in (TEXTS, TEXTS[::-1], TEXTS[3:]):
        found = [run.ids[a:b].tolist() for run in encoder.encode(pa.array(texts)) for a, b in zip(run.bounds, run.bounds[1:])]
        assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
