from riskframe.cli import main
from riskframe.llm import jobs

main(modules=[jobs])
