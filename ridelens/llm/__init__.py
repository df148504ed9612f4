"""Preparing text corpora for training language models.

Operators over documents, web pages and conversations, each a function from
DataFrame to DataFrame:

* ``tokens``   -- token counts of whole texts
* ``exact``    -- exact duplicates
* ``simhash``  -- near duplicates by SimHash fingerprints
* ``licenses`` -- licence notices inside texts
* ``lines``    -- lines that repeat across documents, exactly or nearly
* ``packing``  -- length buckets and token-budget batches
* ``sequences`` -- fixed-length sequences with as little room left as possible
* ``warc``     -- writing and reading web archives
* ``mixing``   -- mixing sources to target weights
* ``quality``  -- document statistics and a learned quality verdict
* ``html``     -- visible text of web pages
* ``conversations`` -- faulty turns and the cheapest repairs
* ``repetitions`` -- words repeated over and over

``queries`` applies each to the tables in a folder.
"""
