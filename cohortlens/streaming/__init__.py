"""Tables that are updated incrementally from streaming input.

Each module starts one Structured Streaming query over any streaming DataFrame and writes its results and checkpoint
under one ``store`` directory. Restarting with the same directory resumes from the checkpoint. Late data is never
dropped, so there are no watermarks, and results do not depend on arrival order or micro-batch boundaries.
"""
