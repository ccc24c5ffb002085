"""Jobs with side effects (loads, refreshes, exports) and the named queries built on them."""
