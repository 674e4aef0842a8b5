"""Individual job steps exposed as standalone plans for inspecting intermediate results."""
