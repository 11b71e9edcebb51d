from worklens.llm.cli import main

main()
