"""Tables that Structured Streaming keeps up to date as files, calls and traces arrive.

Every stream gives the same table for any batching, order of arrival or restart, however late or often a row comes.
Each function here runs its stream, keeping its checkpoint and tables in the store, and then returns its table.
"""
