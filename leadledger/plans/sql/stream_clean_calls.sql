-- The cleaned calls once the stream has ended.
-- uses: clean_calls
FROM clean_calls
