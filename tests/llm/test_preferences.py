from peakwatch.llm.preferences import format_preferences

SCHEMA = "pair_id long, preferred boolean, turn int, role string, text string, prompt string"


def test_prompt_is_the_longest_common_start(spark):
    # Chat turns made up for the test.
    same = [(0, "system", "Be brief."), (1, "user", "Hi <|end|>"), (2, "assistant", "Hello!")]
    rows = [(1, side, *turn, "x") for side in (True, False) for turn in same]
    rows += [(1, True, 3, "user", "More?", None), (1, True, 4, "assistant", "Yes.", None),
             (1, False, 3, "user", "More?", None), (1, False, 4, "assistant", "", None),
             (2, True, 0, None, None, None), (2, True, 0, None, None, None), (2, True, 1, "assistant", "alone", None),
             (3, True, 0, "user", "equal", None), (3, False, 0, "user", "equal", None), (None, True, 0, "user", "x", None)]
    out = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {1, 2, 3}
    first = out[1]
    assert first.shared_turns == 4
    assert first.prompt == ("<|system|>\nBe brief.<|end|>\n<|user|>\nHi < |end|><|end|>\n<|assistant|>\nHello!<|end|>\n"
                            "<|user|>\nMore?<|end|>\n")
    assert first.chosen == "<|assistant|>\nYes.<|end|>\n" and first.rejected == "<|assistant|>\n<|end|>\n"
    assert [first.chosen[s.start:s.end] for s in first.chosen_learned] == ["Yes.<|end|>\n"]
    assert [first.rejected[s.start:s.end] for s in first.rejected_learned] == ["<|end|>\n"]
    assert (out[2].shared_turns, out[2].prompt, out[2].rejected) == (0, "", "")
    assert out[2].chosen == "<|user|>\n<|end|>\n<|assistant|>\nalone<|end|>\n"
    assert (out[3].shared_turns, out[3].chosen, out[3].rejected) == (1, "", "")


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
