"""DuckDB SQL statements of job results, one ``<job name>.sql`` file per job.

Each statement reads the tables as views named after them (``corpus_files``,
``doc_messages``, ``export_lines``, ``gold_labels``) and states what the job
returns in the plainest terms, per token where the job works sparsely; the
tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name to SQL text, for every statement shipped with the package."""
    folder = resources.files(__name__)
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
