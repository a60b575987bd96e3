"""Operators that turn raw pages, documents and chats into training data for language models.

Unless documented otherwise, operators follow these conventions:

- Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Offsets are zero-based and measured in code points, and end offsets are exclusive.
- Duplicate rows are preserved, and empty input produces an empty result.
- Operators that add columns keep existing columns, but overwrite any with the same name.
"""
