"""lawsift: Spark jobs that prepare legal documents for search.

Four families of jobs, each a chain of DataFrame transformations:

* suggestions  -- law headings -> weighted autocomplete suggestions per publication
* assembly     -- articles + typed links -> XML documents with their parts spliced in
* enrichment   -- law documents -> per-publication popularity vectors
* updates      -- factoid messages (batch or stream) -> a keyed, always-current factoid table

``lawsift.operators`` holds DataFrame -> DataFrame building blocks, ``lawsift.plans``
the table-level jobs and reports that read a folder of tables, ``lawsift.streaming``
the Structured Streaming versions, ``lawsift.sources`` readers and writers with
declared schemas, and ``lawsift.functions`` the Column expressions they share.
"""

__version__ = "0.1.0"
