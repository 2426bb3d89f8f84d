"""Jobs: one function per published result, each taking the session and the
folder holding the planner's tables."""
