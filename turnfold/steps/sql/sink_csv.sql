-- uses: prepare_turns
SELECT * FROM prepare_turns
