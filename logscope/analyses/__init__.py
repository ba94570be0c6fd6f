"""Log analyses, implemented as DataFrame transformations.

`entries` has the schema of the `log_entries` table and `collected` that of `log_lines`. Both may
contain duplicates from redelivery, which every analysis counts only once. See
`logscope.operators.timing` for the definitions of thread order, gaps and working gaps.
"""
