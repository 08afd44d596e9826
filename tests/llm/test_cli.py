import json
import os

from offblock.llm.cli import commands, main
from offblock.llm.queries import TRAINING_VOCABULARY
from tests.building import read_table


def test_all_commands_end_to_end(spark, tiny_dir, tmp_path, capsys):
    invoked_commands = set()

    def run_cli(command_line):
        args = command_line.format(**paths).split()
        invoked_commands.add(args[0])
        main([*args, "--json"])
        return [json.loads(row) for row in capsys.readouterr().out.split("\n") if row]

    table_names = ("documents", "labels", "pages", "embeddings", "conversations")
    paths = {name: f"{tiny_dir}/{name}.parquet" for name in table_names}
    paths |= {
        "work": tmp_path,
        "bpe": os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY),
    }
    assert all(row["text"] and "html" not in row for row in run_cli("extract {pages}"))
    assert len(run_cli("score-toxicity {documents} {labels}")) == len(
        read_table(tiny_dir, "documents")
    )

    run_cli("drop-near-copies {documents} --save {work}/distinct")
    run_cli("cut-repeats {work}/distinct --save {work}/cut.parquet")
    run_cli("encode {work}/cut.parquet {bpe} --save {work}/ids")
    texts = sorted(row["text"] for row in read_table(tmp_path, "cut"))
    assert sorted(row["text"] for row in run_cli("decode {work}/ids {bpe}")) == texts
    n_tokens = sum(
        row["n_tokens"] for row in run_cli("count-tokens {work}/cut.parquet {bpe}")
    )
    assert (
        sum(
            sum(batch["lengths"])
            for batch in run_cli("pack {work}/cut.parquet {bpe} --pad-id 0")
        )
        == n_tokens
    )

    answered_conv_ids = {
        row["conv_id"]
        for row in read_table(tiny_dir, "conversations")
        if row["role"] == "assistant"
    }
    assert {
        row["conv_id"]
        for row in run_cli("format-chats {conversations} {bpe}")
        if any(row["loss_mask"])
    } == answered_conv_ids
    assert len(run_cli("search {embeddings} {embeddings} -k 1")) == len(
        run_cli("group-embeddings {embeddings}")
    )
    assert invoked_commands == {command.name for command in commands}
