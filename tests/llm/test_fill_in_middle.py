import hashlib
import re

import pytest
import zstandard

from dealscope.llm.fill_in_middle import Frames, MiddleConfig, fill_in_middle, original, store_frames, with_digests
from tests.llm.rows import documents, prose

TEXTS = [
    None, "", "\n", "one line", "one\ntwo", "one\ntwo\n", "\n\n\nx", "é\n🙂🙂\nß" * 9, "holds <M> itself\nx", "<P", "S>\n<\nM>",
    "x" * 300, "\n" * 300, "\n".join(prose(i, 9) for i in range(40)), "twice\n", "twice\n", "a\r\nb c\n",
]


def expected(doc_id, text, config):
    """The rearrangement by plain string operations."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    told = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    one, two, chosen, form = (int(told[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= config.percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if form % 100 < config.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("config", [
    MiddleConfig(), MiddleConfig(frame_bytes=7), MiddleConfig(seed="other", percent=60, suffix_first=0, frame_bytes=64),
])
def test_rearranged_texts_and_their_originals(spark, config):
    texts = TEXTS * 6  # other ids, other cuts
    rows = fill_in_middle(store_frames(documents(spark, texts), config), config).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, form, prefix, middle, output = expected(row.doc_id, texts[row.doc_id], config)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        frames = [bytes(f) for f in row.frames]
        joined = zstandard.ZstdDecompressor().stream_reader(b"".join(frames), read_across_frames=True).read()
        assert joined.decode() == output
        assert b"".join(original(Frames(frames), row.form, config)).decode() == (texts[row.doc_id] or "")


def test_digests(spark):
    rows = with_digests(fill_in_middle(store_frames(documents(spark, TEXTS)))).collect()
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rows:
        assert row.output_sha256 == sha256(expected(row.doc_id, TEXTS[row.doc_id], MiddleConfig())[-1])
        assert row.restored_sha256 == sha256(TEXTS[row.doc_id] or "")


def test_no_documents_and_no_id(spark):
    assert fill_in_middle(store_frames(documents(spark, []))).count() == 0
    nameless = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")
    assert fill_in_middle(store_frames(nameless)).first().n == 2


def test_whole_frames_move_unread():
    config = MiddleConfig(frame_bytes=8)
    from dealscope.llm.fill_in_middle import FrameWriter

    out = FrameWriter(config.frame_bytes)
    for i in range(6):
        out.write(b"%08d" % i)
    frames = out.finish()
    moved = FrameWriter(config.frame_bytes)
    Frames(frames).copy_to(moved, 12, 44)
    assert set(frames[2:5]) <= set(moved.finish())
