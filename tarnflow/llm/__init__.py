"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Unless documented otherwise, each operator reads the `doc_id` and `text` columns and ignores all
others, regardless of name. Null text is treated as empty, and empty input produces empty output.
"""
