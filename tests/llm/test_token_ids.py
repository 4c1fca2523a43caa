"""Token ids of whole texts, against the tokenizer library itself.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from furrow.llm.bpe import Encoder

PARTS = ["a", "b", "'s", "'ll", "'", " ", "  ", "\n", "\t", "\r\n", "12", "½", "é", "中文", "Привет", "’", "“", "—", "...", "\U0001F600",
         " ", "　", "क", "़", "<|endoftext|>", "\x0b", "\x1c", "٣", "I'm", "'re "]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library_in_every_script(special):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += ["x" + " " * 3_000_000 + "y", "今天天气很好，我们去公园。", "Как дела? Это — тест.", "\n" * 5000, ""]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = not special
    found = []
    for ids, counts in Encoder(path, special).chunks(pa.array(texts)):
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
