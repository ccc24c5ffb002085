"""DataFrame -> DataFrame building blocks; none of them writes or collects."""
